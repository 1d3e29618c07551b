-- Number of stored plane documents.
SELECT count(*) AS n_docs FROM plane_docs
