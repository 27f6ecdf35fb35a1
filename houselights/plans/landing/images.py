"""Extract image URLs from the site's pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    flatten,
    transform,
)

from houselights.functions.markup import elements, extract_image_tags
from houselights.sources.workspace import Workspace


def extract_image_urls(pages: DataFrame) -> DataFrame:
    """Extract URLs from image ``src`` and ``srcset`` attributes and count the pages per URL."""
    urls = flatten(
        transform(
            "images.attributes", lambda image: array(image["src"], image["srcset"])
        )
    )
    return (
        pages.select(elements(extract_image_tags("html"), ["img"]).alias("images"))
        .select(explode(array_distinct(urls)).alias("image_url"))
        .where("contains(image_url, 'http')")
        .groupBy("image_url")
        .agg(count("*").alias("page_count"))
    )


def page_image_urls(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the image URLs in all landed pages, for cache invalidation."""
    return extract_image_urls(
        Workspace(spark, data_dir, **settings).landed("site_pages")
    )
