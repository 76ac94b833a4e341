"""Results that several steps of one query read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.config import checkpoint_root


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and read back from the shared checkpoint folder by every
    step that uses it, so that its input is scanned once and a lost executor
    doesn't cost the result."""
    root, context = checkpoint_root(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()
