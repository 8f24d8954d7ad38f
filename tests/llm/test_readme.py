"""Check that the example in the rillet.llm README runs unmodified."""

import re
from pathlib import Path

import rillet.llm
from rillet.plans.small import create_small_df
from tests.llm.corpora import create_documents_df, prose


def test_readme_example_runs(spark):
    readme = (
        Path(rillet.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "docs": create_documents_df(spark, [(1, prose(1, 30)), (2, prose(1, 30))]),
        "benchmark": create_small_df(
            spark, [(1, prose(1, 20))], "item_id long, text string"
        ),
    }
    exec(example, namespace)
    assert namespace["unique"].count() == 1
