"""Fixtures that build small corpora for the operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_df


@pytest.fixture
def documents(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with extra columns that collide with internal column names."""

    def make_documents(rows: Iterable[tuple]) -> DataFrame:
        return make_df(spark, rows, "doc_id long, text string").withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        )

    return make_documents


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
