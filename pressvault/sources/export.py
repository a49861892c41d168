"""Export the archive as one JSON document per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.schema import ARTICLE_COLUMNS

# Keep NULL fields as explicit nulls, and write timestamps as ISO-8601
# without a zone (they are wall-clock values).
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def archive_documents(articles: DataFrame) -> DataFrame:
    """``(gkg_record_id, doc)``: each article as a JSON object of its 17 columns."""
    doc = F.to_json(F.struct(*[F.col(c) for c in ARTICLE_COLUMNS]), JSON_OPTIONS)
    return articles.select("gkg_record_id", doc.alias("doc"))


def export_json_lines(articles: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the documents as compressed JSON-lines files (one object per line)."""
    (archive_documents(articles).select("doc")
        .write.mode("overwrite").option("compression", compression).text(path))
