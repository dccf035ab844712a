"""Test that multi-pass operators return the same rows when shuffle files are lost between passes."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from macroloom.llm.exact_dedup import drop_exact_copies
from macroloom.llm.mixing import MixtureConfig, resample_sources
from macroloom.llm.near_dedup import drop_near_copies
from tests.llm.corpora import documents, replace_random_words, generate_prose
from tests.support import collect_tuples

ORIGINALS = [
    (n, generate_prose(n, 150), "en", "web" if n % 3 else "books") for n in range(40)
]
EXACT_DUPLICATES = [(100 + n, text.upper(), *rest) for n, text, *rest in ORIGINALS[:10]]
NEAR_DUPLICATES = [
    (200 + n, replace_random_words(text, 1, n), *rest)
    for n, text, *rest in ORIGINALS[10:20]
]


def thin_out(docs):
    return resample_sources(docs, MixtureConfig(max_epochs=1.0, budget_share=0.7))


@contextmanager
def losing_shuffle_files(spark):
    """Simulate executor loss by unregistering all shuffle map outputs after every Parquet write."""
    env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def write_and_drop_map_outputs(writer, path):
        original_write(writer, path)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())

    with patch.object(DataFrameWriter, "parquet", write_and_drop_map_outputs):
        yield


def run_on_shuffled_rows(spark, operator):
    """Return the operator's output rows and the number of input rows computed, including recomputation."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    docs = documents(spark, ORIGINALS + EXACT_DUPLICATES + NEAR_DUPLICATES)
    return (
        collect_tuples(
            operator(docs.mapInArrow(count_rows, docs.schema).repartition(5, "doc_id"))
        ),
        row_counter.value,
    )


@pytest.mark.parametrize("operator", [drop_exact_copies, drop_near_copies, thin_out])
def test_shuffle_file_loss_does_not_change_results(spark, operator):
    baseline, _ = run_on_shuffled_rows(spark, operator)
    with losing_shuffle_files(spark):
        recovered, n_computed = run_on_shuffled_rows(spark, operator)
    assert recovered == baseline
    assert (
        0
        < len(recovered)
        < len(ORIGINALS + EXACT_DUPLICATES + NEAR_DUPLICATES)
        < n_computed
    )
