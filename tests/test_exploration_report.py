import pyarrow.parquet as pq

from cardsift.catalog import get_all_jobs, get_equivalent_sql
from cardsift.plans.exploration.report import CHAPTERS, exploration_report
from tests.comparison import assert_same_table, run_sql


def test_every_section_is_written_and_listed(spark, small_dir, tmp_path):
    manifest = exploration_report(spark, small_dir, str(tmp_path)).collect()
    jobs = get_all_jobs()
    assert len(manifest) == sum(map(len, CHAPTERS.values()))
    for entry in manifest:
        section_table = pq.read_table(tmp_path / entry.chapter / entry.section)
        assert len(section_table) == entry.n_rows
        if sql := get_equivalent_sql(jobs[entry.section]):
            assert_same_table(section_table, run_sql(sql, small_dir))
