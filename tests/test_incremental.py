"""Profiles added up from file summaries against the profile of all statements at once."""

from pyspark.sql import functions as F

from lodlens.plans import jobs
from lodlens.plans import profile as P
from lodlens.plans.incremental import profile_from_summaries, summarize_files
from lodlens.session import scratch_path

from .conftest import data_dir

#: What may be an estimate: counts of distinct subjects, objects or entities, and means over them.
ESTIMATES = {(c, None) for c in ("property_distinct_subjects", "property_distinct_objects", "properties_per_subject",
                                 "properties_per_object", "out_degree", "in_degree", "distinct_entities")}
ESTIMATES |= {("typed_subjects", "subjects"), ("labeled_subjects", "subjects")}


def _cells(df):
    return {tuple(r[c] for c in ("dump_id", "criterion", "measure", "key", "key2")): next(
        v for v in (r.n, r.number, r.time) if v is not None) for r in df.collect()}


def test_summaries_add_up_in_any_order(spark):
    root, lines = scratch_path(spark, "summaries"), spark.read.parquet(data_dir("sf0.01") + "/nt_lines.parquet")
    files = lines.select("file_name").distinct().count()
    late = F.col("file_name").rlike("-0[02][.]")
    assert summarize_files(lines.where(~late), root) + summarize_files(lines, root) == files
    assert summarize_files(lines, root) == 0

    got = _cells(P.filled(profile_from_summaries(spark, root)))
    want = _cells(P.filled(P.profile(jobs.load_ntriples(spark, data_dir("sf0.01")))))
    assert got.keys() == want.keys()
    for cell, value in want.items():
        if {(cell[1], None), (cell[1], cell[2])} & ESTIMATES:
            assert abs(got[cell] - value) <= 0.05 * value, cell
            assert value >= 20 or cell[1] != "property_distinct_objects" or got[cell] == value
        elif isinstance(value, float):
            assert abs(got[cell] - value) <= 1e-9 * abs(value), cell
        else:
            assert got[cell] == value, cell
