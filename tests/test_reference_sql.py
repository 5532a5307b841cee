"""Jobs compared with reference SQL run in DuckDB over the same tables."""

import duckdb
import pytest

from pairline.plans import archive, decoding


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("order_feed", "payment_feed", "match_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(pdf):
    pdf = pdf.copy()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            col = pdf[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = col.astype("datetime64[us]").astype("int64")
        elif pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return sorted(map(tuple, pdf.astype(object).where(pdf.notna(), None).values.tolist()), key=repr)


CASES = [
    (decoding.landing_completeness, decoding.LANDING_COMPLETENESS_SQL),
    (decoding.producer_resends, decoding.PRODUCER_RESENDS_SQL),
    (archive.archive_duplicates, archive.ARCHIVE_DUPLICATES_SQL),
    (archive.archive_compaction, archive.ARCHIVE_COMPACTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_equals_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    got = job(spark, path).toPandas()
    want = _duck(path, sql)[list(got.columns)]
    assert _norm(got) == _norm(want)
