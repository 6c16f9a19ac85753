"""Answers stay readable and complete where figures are missing; scoring needs a saved model."""

from __future__ import annotations

import pytest
from agora.plans.model import delay_batch_scoring


def test_scoring_without_a_model_fails(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError):
        delay_batch_scoring(spark, tiny, str(tmp_path / "none"))
