"""The quality ranking learns from every labelled text."""

import numpy as np

from vertexloom.llm import quality


def test_rare_bad_texts_all_count(spark):
    # Made-up features: one text in 5000 is bad, and only those have the first feature.
    width = len(quality.BYTE_CLASSES) + 4
    rows = spark.range(50_000).selectExpr(
        f"array(if(id % 5000 = 7, 1D, 0D)) || array_repeat(id % 10 / 10D, {width - 1}) as features", "cast(id % 5000 <> 7 as long) as quality"
    )
    weights, least = quality.learn_ranking(rows)
    found = np.array([r.features for r in rows.collect()]) @ weights
    assert (found < least).sum() == 10
    assert weights[0] < -5
