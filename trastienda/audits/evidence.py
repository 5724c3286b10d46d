"""Mask sensitive values in audit evidence so that it is safe to share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import abbreviate, truncate_with_ellipsis

# Placeholder for secrets, and maximum preview lengths (in code points) for tokens and file content.
MASK = "********"
TOKEN_PREVIEW_LENGTH = 50
CONTENT_PREVIEW_LENGTH = 100


def mask_evidence_text(field_name: Column, text: Column) -> Column:
    """Mask passwords and short tokens, and truncate long tokens and file content."""
    is_token = field_name.rlike("(?iu)token")
    return (
        F.when(text.isNull(), text)
        .when(field_name.rlike("(?iu)password"), MASK)
        .when(
            is_token & (F.length(text) > TOKEN_PREVIEW_LENGTH),
            truncate_with_ellipsis(text, TOKEN_PREVIEW_LENGTH),
        )
        .when(is_token, MASK)
        .when(
            field_name == "file_content",
            abbreviate(text, CONTENT_PREVIEW_LENGTH, CONTENT_PREVIEW_LENGTH),
        )
        .otherwise(text)
    )


def with_masked_evidence(observations: DataFrame) -> DataFrame:
    """Return the observations with masking applied to the text of every ``evidence`` entry."""

    def mask_entry(entry: Column) -> Column:
        return entry.withField(
            "field_text", mask_evidence_text(entry["field_name"], entry["field_text"])
        )

    return observations.withColumn("evidence", F.transform("evidence", mask_entry))


def explode_evidence(observations: DataFrame) -> DataFrame:
    """Return one masked row per evidence entry, including observations of unknown checks."""
    return (
        with_masked_evidence(observations)
        .select("observation_id", "evidence")
        .distinct()
        .select(
            "observation_id", F.posexplode_outer("evidence").alias("place", "entry")
        )
        .where(F.isnotnull("entry"))
        .select(
            "observation_id",
            (F.col("place") + 1).alias("entry_no"),
            "entry.field_name",
            F.col("entry.field_text").alias("masked_text"),
        )
    )
