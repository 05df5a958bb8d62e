"""Words and named entities that readers had in common before they dropped off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.functions.columns import ratio
from audiencelab.functions.skew import spread_join
from audiencelab.operators.retrieval import TOKEN_PATTERN, article_text


def entity_labels(text: Column) -> Column:
    """Labels of a JSON array of entities; other text has none."""
    array = F.when(F.ltrim(text).startswith("["), text)
    return F.coalesce(F.from_json(array, "array<struct<Label string>>")["Label"], F.array().cast("array<string>"))


def article_terms(articles: DataFrame) -> DataFrame:
    """Distinct (news_id, kind, term): lower-cased words of title and abstract, and entities as they are written."""
    words = F.split(F.lower(article_text(F.col("title"), F.col("abstract"))), TOKEN_PATTERN)
    entities = F.concat(entity_labels(F.col("title_entities")), entity_labels(F.col("abstract_entities")))
    kinds = [
        articles.select("news_id", F.lit(kind).alias("kind"), F.explode(F.array_distinct(terms)).alias("term"))
        for kind, terms in (("word", words), ("entity", entities))
    ]
    return kinds[0].unionByName(kinds[1]).where("term != ''")


def disengagement_themes(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Share of at-risk and of engaged readers whose last reads hold each term, and the ratio of both.

    ``reads`` holds user_id, engagement_status (Engaged, or at risk) and news_id.  A
    reader counts once per term.  Reads of unknown articles have no terms, but their readers
    count in the shares.  Articles that very many people read are spread over tasks.
    """
    reads = reads.select("user_id", (F.col("engagement_status") != "Engaged").alias("at_risk"), "news_id").distinct()
    groups = (F.count_if("at_risk").cast("long"), F.count_if(~F.col("at_risk")).cast("long"))
    everyone = reads.select("user_id", "at_risk").distinct().agg(groups[0].alias("_at_risk"), groups[1].alias("_engaged"))
    held = spread_join(reads, article_terms(articles), "news_id").select("kind", "term", "user_id", "at_risk").distinct()
    counted = held.groupBy("kind", "term").agg(groups[0].alias("at_risk_readers"), groups[1].alias("engaged_readers"))
    # ``everyone`` is one row.
    shares = counted.crossJoin(F.broadcast(everyone)).select(
        "kind", "term", "at_risk_readers", "engaged_readers",
        ratio("at_risk_readers", "_at_risk").alias("at_risk_share"),
        ratio("engaged_readers", "_engaged").alias("engaged_share"),
    )
    return shares.withColumn("lift", ratio("at_risk_share", "engaged_share"))
