import pytest
from pyspark.sql.functions import col

from marketloom.operators import presence
from tests.support import create_df


@pytest.mark.parametrize("n_others, let_through", [(5, 0), (5000, 100)])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, n_others, let_through
):
    monkeypatch.setattr(presence, "WORD_NUMBER_BITS", 4)
    matching_keys = [None, 1, 1, 4]
    unmatched_keys = list(range(-100, 0))
    df = create_df(
        spark, [(key,) for key in matching_keys + unmatched_keys], {"_may_match": "int"}
    )
    other_df = create_df(
        spark, [(key,) for key in (None, *range(n_others))], {"id": "bigint"}
    )
    splits = presence.split_by_possible_match(df, other_df, {"id": col("_may_match")})
    candidates, excluded = (
        [key for (key,) in split_df.collect()] for split_df in splits
    )
    assert [key for key in candidates if key not in unmatched_keys] == matching_keys
    assert (
        sorted(key for key in candidates + excluded if key not in matching_keys)
        == unmatched_keys
    )
    assert len(excluded) == len(unmatched_keys) - let_through
