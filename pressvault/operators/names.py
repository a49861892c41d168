"""Organizations and persons under one key for all spellings.

Keys are computed where an article is read, so names are unified without a join over
the archive's (article, name) links.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressvault.functions.names import name_key_of
from pressvault.session import written


@F.arrow_udf(T.ArrayType(T.StringType()))
def _keys(names: pa.Array) -> pa.Array:
    """The key of every name, computed once for each distinct name of a batch."""
    coded = names.flatten().dictionary_encode()
    keys = pa.array([name_key_of(v) for v in coded.dictionary.to_pylist()], pa.string())
    lengths = names.value_lengths().fill_null(0).to_numpy()
    offsets = pa.array([0, *lengths.cumsum().tolist()], pa.int32())
    return pa.ListArray.from_arrays(offsets, keys.take(coded.indices))


def name_keys(*columns: str) -> Column:
    """The distinct name keys of an article's lists of names, sorted, without the empty key."""
    names = F.concat(*[F.coalesce(F.col(c), F.array().cast("array<string>")) for c in columns])
    return F.array_sort(F.array_remove(F.array_compact(F.array_distinct(_keys(names))), ""))


def _without(position: Column) -> Column:
    """``name`` without its character at ``position``."""
    return F.concat(F.substring(F.col("name"), F.lit(1), position - 1), F.substring(F.col("name"), position + 1, F.length("name")))


def misspelled_names(articles: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Pairs of names that one inserted, deleted or replaced character makes equal.

    ``kinds`` maps each kind of name to its column; kinds are not mixed.  Names one edit
    apart agree once a character is removed from one of them or, at the same place,
    from both.  So names are joined on hashes of what is left after each removal, and only
    those that meet are compared.
    """
    links = None
    for kind, column in kinds.items():
        found = articles.select(F.lit(kind).alias("kind"), F.explode(name_keys(column)).alias("name"))
        links = found if links is None else links.unionByName(found)
    names = written(links.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n")), "name-counts")

    places = F.sequence(F.lit(1), F.length("name"))
    replaced = names.select("kind", "name", "n", F.explode(F.transform(places, lambda i: F.xxhash64(i, _without(i)))).alias("form"))
    shorter = names.select("kind", "name", "n", F.explode(F.array_distinct(F.transform(
        places, lambda i: F.xxhash64(_without(i))))).alias("form"))
    whole = names.select("kind", F.col("name").alias("other"), F.col("n").alias("n_other"), F.xxhash64("name").alias("form"))
    others = replaced.select("kind", F.col("name").alias("other"), F.col("n").alias("n_other"), "form")
    pairs = (replaced.join(others, ["kind", "form"]).where("name < other")
             .unionByName(shorter.join(whole, ["kind", "form"]))
             .where(F.levenshtein("name", "other") == 1))
    rare = (F.col("n") < F.col("n_other")) | (F.col("n") == F.col("n_other")) & (F.col("name") > F.col("other"))
    return pairs.select("kind", F.when(rare, F.col("name")).otherwise(F.col("other")).alias("rare_name"),
                        F.when(rare, F.col("other")).otherwise(F.col("name")).alias("common_name"),
                        F.least("n", "n_other").alias("n_rare"), F.greatest("n", "n_other").alias("n_common"))
