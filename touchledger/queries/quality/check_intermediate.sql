FROM declared_checks WHERE model SIMILAR TO '(session|channel|attribution)_.*'
