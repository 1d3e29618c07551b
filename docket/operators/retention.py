"""Moving old documents out of a collection into an archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docket.operators.collection import Collection, append, bucket_layout_kept, replace


def archive_documents(coll: Collection, archive: Collection, old: Column) -> int:
    """Move the documents for which ``old`` is true into ``archive``; return their number.

    The archive is written first and keeps what earlier runs put there.  A document
    it holds already, field by field, is not written again, so a run stopped
    between the two writes is finished by the next one.  Other writers must not
    change the collection meanwhile."""
    leaving = coll.read().where(old)
    n = leaving.count()
    if n == 0:
        return 0
    kept = archive.read()
    same = [leaving[c].eqNullSafe(kept[c]) for c in leaving.columns if c in kept.columns]
    append(archive, leaving.join(kept, same, "left_anti"))
    with bucket_layout_kept(coll.spark):
        replace(coll, coll.read().where(~F.coalesce(old, F.lit(False))))
    return n
