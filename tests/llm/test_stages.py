import json

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from ticketmill.llm.stages import resume_stages


class FakeStages:
    """Stages that each drop every other row and record that they ran. The stage named by `broken` fails on write."""

    def __init__(self, broken: str | None = None):
        self.ran, self.broken = [], broken
        self.stages = [self._stage("first", 2), self._stage("second", 4)]

    def _stage(self, name: str, modulus: int) -> tuple:
        def filter_docs(spark, docs, folder):
            self.ran.append(name)
            return docs.filter(
                "raise_error(doc_id) IS NULL"
                if name == self.broken
                else f"doc_id % {modulus} = 0"
            )

        return name, filter_docs

    def ids(self, spark, folder) -> list[int]:
        return sorted(
            row.doc_id
            for row in resume_stages(
                spark, self.stages, str(folder), f"{folder}/work"
            ).collect()
        )


def test_resume_runs_only_incomplete_or_stale_stages(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        FakeStages(broken="second").ids(spark, tmp_path)

    for expected_stages in (["second"], []):
        job = FakeStages()
        assert (job.ids(spark, tmp_path), job.ran) == ([0, 4, 8], expected_stages)
    assert [
        json.loads(file.read_text())["rows"]
        for file in sorted(tmp_path.glob("work/*.json"))
    ] == [5, 3]

    documents(spark, ["late"]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    job = FakeStages()
    assert (job.ids(spark, tmp_path), job.ran) == ([0, 0, 4, 8], ["first", "second"])


def test_resume_handles_empty_table_with_conflicting_column(spark, tmp_path):
    documents(spark, ["gone"]).limit(0).selectExpr("*", "1 AS _metadata").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for expected_stages in (["first", "second"], []):
        job = FakeStages()
        assert (job.ids(spark, tmp_path), job.ran) == ([], expected_stages)
