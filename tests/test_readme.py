"""Test that the Python examples in the README run unmodified."""

import re
from pathlib import Path


def test_examples_run(spark, folder):
    rows = [(0, 0.0, [0.0, 2.0, 1.0]), (1, 1.0, [3.0, 0.0, 1.0]), (2, 1.0, None)]
    history_df = spark.createDataFrame(
        rows, "id int, label double, features array<double>"
    )
    history_df.write.parquet(f"{folder}/inbox")
    namespace = {
        "spark": spark,
        "inbox": f"{folder}/inbox",
        "models": f"{folder}/models",
        "history": history_df,
        "probes": history_df.dropna().drop("label"),
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    for example in examples:
        exec(example, namespace)
