"""Jobs that write a table replace its previous version and return what it holds."""

import pytest

from pairline.plans import archive, decoding


@pytest.mark.parametrize("job", [decoding.quarantine_records, archive.archive_compaction, archive.match_upsert,
                                 ])
def test_second_run_replaces_the_first(spark, small, odd, tmp_path, job):
    out = f"{tmp_path}/table"
    job(spark, odd, out=out)
    returned = job(spark, small, out=out)
    written = spark.read.parquet(out)
    assert returned.count() == written.count() > 0
    fresh = job(spark, small)
    assert written.exceptAll(fresh).isEmpty() and fresh.exceptAll(written).isEmpty()
