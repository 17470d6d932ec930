"""Test that stages recomputed after executor loss produce the same results."""

import pytest

from holdfast.llm import shingles
from holdfast.llm.mixing import plan_standard_mix
from tests.llm.corpus import create_docs_df, generate_text
from tests.support.results import assert_same_rows
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: shingles.build_shingle_vectors(docs, 5, 0.5),
        lambda docs: plan_standard_mix(docs).blocks(),
    ],
    ids=["numbered blocks of shingles", "drawn blocks of a mix"],
)
def test_recomputing_lost_stages_gives_the_same_rows(
    spread_spark, monkeypatch, operator
):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 3000)
    rows = [(n, generate_text(n % 40, 90 + n % 7), str(n % 3)) for n in range(200)]
    result = operator(
        create_docs_df(spread_spark, rows, "source string").repartition(3, "doc_id")
    )
    before = result.toArrow()
    simulate_executor_loss(spread_spark)
    assert before.num_rows > 20
    assert_same_rows(result, before)
