"""Entry point for `python -m touchledger` and spark-submit."""

from touchledger.cli import main

raise SystemExit(main())
