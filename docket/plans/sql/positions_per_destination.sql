-- Documents per destination and their share of all documents.
SELECT dest, count(*) AS n_docs, count(*) / (SELECT count(*) FROM plane_docs) AS share
FROM plane_docs
GROUP BY dest
