"""Landed pages of the ticket site."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from houselights.operators.joins import present_in
from houselights.operators.keyed import latest_per_key


def get_latest_pages(
    pages_df: DataFrame, kind: str, urls_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest page of `kind` per URL, filtered by the one-column `urls_df` if given."""
    pages_df = pages_df.where(col("page_kind") == kind)
    if urls_df is not None:
        pages_df = present_in(pages_df, urls_df.toDF("page_url"), ["page_url"])
    return latest_per_key(pages_df, ["page_url"], "fetched_at", "page_id")
