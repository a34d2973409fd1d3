"""Contract ranking by histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each facet (feature) of a contract is binned into a band and scored against its peer group's histogram. The facet's
score, in bits, is log2(count of the most frequent band / count of the contract's band). Missing values score zero
because the data quality checks cover them. The total is the sum of the facet scores, so an auditor can break it down.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.text import blank_to_null
from tenderloom.operators.lookup import LookupTable, lookup, null_safe_join
from tenderloom.plans.contracts import contracts
from tenderloom.storage.scratch import stage

# Scores are rounded to 0.001 bits. No facet can exceed 64 bits, which bounds the number of distinct scores to rank.
_SCORE_DECIMALS = 3
_BAND_KEY = ("facet", "peers", "band")


def score_contracts(df: DataFrame) -> DataFrame:
    """Return every contract with its `rank_no` (equal for ties), `score`, `main_reason` and facet scores in bits."""
    facets = _build_facets()
    facet_cols = (facet.alias(f"{name}_facet") for name, facet in facets.items())
    scored_df = stage(
        _with_supplier_history(df).select("idcontrato", "buyer", "price", *facet_cols)
    )
    rarity_lookup = _compute_band_rarity(
        scored_df.select(F.inline(F.array(*(f"{name}_facet" for name in facets))))
    )
    for name in facets:
        joined_df = rarity_lookup.join(
            scored_df.select("*", f"{name}_facet.*"), _BAND_KEY
        ).fillna(0, "bits")
        scored_df = joined_df.withColumnRenamed("bits", f"{name}_bits").drop(*_BAND_KEY)

    bits = {name: F.col(f"{name}_bits") for name in facets}
    score = F.round(sum(bits.values()), _SCORE_DECIMALS)
    top_facet = F.greatest(
        *(
            F.struct(bits[name].alias("bits"), F.lit(name).alias("name"))
            for name in facets
        )
    )
    scored_df = scored_df.withColumns(
        {"score": score, "main_reason": F.when(score > 0, top_facet["name"])}
    )
    higher_score_count = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col(
        "count"
    )
    ranks_df = (
        scored_df.groupBy("score")
        .count()
        .select("score", (higher_score_count + 1).alias("rank_no"))
    )
    ranked_df = scored_df.join(F.broadcast(ranks_df), "score")
    return ranked_df.select(
        "rank_no",
        "idcontrato",
        "buyer",
        "price",
        "score",
        "main_reason",
        *bits.values(),
    )


def _build_facets() -> dict[str, Column]:
    """Build one struct column per facet, holding its name, the peer group key and the contract's band."""
    price_band = _signed_log2_band(F.col("price"))
    supplier_price_deviation = F.round(F.log2("price") - F.col("usual_log_price")).cast(
        "int"
    )
    facet_specs = {
        "price": (F.concat_ws("/", "division", "procedure"), price_band),
        "procedure": (price_band, blank_to_null("procedure")),
        "duration": (F.col("tipocontrato"), _signed_log2_band(F.col("duration"))),
        "delay": (
            F.lit(None),
            _signed_log2_band(F.datediff("published_on", "signed_on")),
        ),
        "supplier": (
            _signed_log2_band(F.col("other_awards")),
            supplier_price_deviation,
        ),
    }
    return {
        name: F.struct(F.lit(name), peer_group, band).cast(
            "struct<facet: string, peers: string, band: string>"
        )
        for name, (peer_group, band) in facet_specs.items()
    }


def _with_supplier_history(df: DataFrame) -> DataFrame:
    """Return contracts enriched with the count and mean log price of their lead supplier's other priced awards."""
    feature_cols = (
        "price",
        "procedure",
        "division",
        "tipocontrato",
        "duration",
        "published_on",
        "signed_on",
    )
    lead_supplier = F.get("suppliers", 0).alias("supplier")
    contracts_df = stage(
        contracts(df, "buyer", "suppliers", *feature_cols).select(
            "idcontrato", "buyer", lead_supplier, *feature_cols
        )
    )
    log_price = F.log2("price")
    by_supplier = contracts_df.dropna(subset="supplier").groupBy("supplier")
    history_df = by_supplier.agg(
        (F.count(log_price) - 1).alias("other_awards"),
        F.sum(log_price).alias("log_total"),
    )
    leave_one_out_mean = F.try_divide(F.col("log_total") - log_price, "other_awards")
    return lookup(contracts_df, history_df, ["supplier"]).withColumn(
        "usual_log_price", leave_one_out_mean
    )


def _compute_band_rarity(bands_df: DataFrame) -> LookupTable:
    histogram_df = bands_df.dropna(subset="band").groupBy(*_BAND_KEY).count()
    max_counts_df = histogram_df.groupBy("facet", "peers").agg(
        F.max("count").alias("commonest")
    )
    joined_df = null_safe_join(histogram_df, max_counts_df, ["facet", "peers"], "inner")
    return LookupTable(
        joined_df.select(
            *_BAND_KEY, F.log2(F.col("commonest") / F.col("count")).alias("bits")
        )
    )


def _signed_log2_band(value: Column) -> Column:
    """Bin a value into signed logarithmic bands that double in width away from zero."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")
