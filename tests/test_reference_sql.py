"""Every job that has reference SQL returns exactly what the SQL states,
on the small scale and on the tables with nulls, repeats and odd keys."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from roadpulse.plans import batch, reports, streams, tables

RENAMED = {"decode_passages": "decode_passages_job"}


def _pairs(module, names=None):
    out = []
    for n in sorted(dir(module)):
        if n.endswith("_SQL") and not n.startswith("_") and isinstance(getattr(module, n), str):
            job = n[:-4].lower()
            if names is None or job in names:
                out.append((module, job, getattr(module, n)))
    return out


BATCH = _pairs(batch) + _pairs(reports) + _pairs(tables)
STREAMS = _pairs(streams)


def _check(spark, tables_dir, module, job, sql):
    fn = getattr(module, RENAMED.get(job, job))
    got = spark_rows(fn(spark, tables_dir))
    want = duck_rows(duck(tables_dir), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", BATCH, ids=[p[1] for p in BATCH])
def test_batch_job_matches_sql(spark, data_root, folder, module, job, sql):
    _check(spark, f"{data_root}/{folder}", module, job, sql)


@pytest.mark.parametrize("module,job,sql", STREAMS, ids=[p[1] for p in STREAMS])
def test_stream_job_matches_sql(spark, data_root, module, job, sql):
    _check(spark, f"{data_root}/sf0.001", module, job, sql)
