-- What a full rebuild takes as clean spend once the revisions have come.
SELECT * EXCLUDE (revision_id, revised_at) FROM upsert_spend_revisions
