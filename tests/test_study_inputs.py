"""Test the feature table that model studies materialize before fitting."""

import re

from moundcast.queries import models

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_ablation_feature_codegen_stays_within_jit_limit(awkward, monkeypatch, capsys):
    monkeypatch.setattr(models, "materialize", lambda df: df)
    monkeypatch.setattr(models.studies, "ablation", lambda df: df)
    # Disable AQE because an adaptive plan has no generated code until it executes.
    original_aqe_setting = awkward.spark.conf.get(AQE_ENABLED_KEY)
    awkward.spark.conf.set(AQE_ENABLED_KEY, "false")
    try:
        awkward.run(models.feature_group_ablation).explain("codegen")
    finally:
        awkward.spark.conf.set(AQE_ENABLED_KEY, original_aqe_setting)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_SIZE_LIMIT
    )
