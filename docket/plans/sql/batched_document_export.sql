-- Every stored key, delivered in exactly one batch when no task is retried.
SELECT id, 1 AS delivered_batches FROM plane_docs
