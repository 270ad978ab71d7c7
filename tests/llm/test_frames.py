"""Test that the DataFrame helpers restore the caller's session configuration."""

import pytest

from pricelake.llm import frames

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_settings_are_restored_after_failure(spark):
    original_value = spark.conf.get(BATCH_BYTES_SETTING)
    with pytest.raises(RuntimeError), frames.settings(
        spark, {BATCH_BYTES_SETTING: "1k"}
    ):
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1k"
        raise RuntimeError
    assert spark.conf.get(BATCH_BYTES_SETTING) == original_value
