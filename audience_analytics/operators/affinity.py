"""Which titles the same people watch, and what to recommend to each viewer.

Both start from the number of viewers that two titles share. Customers are dealt into blocks.
Where a block has few titles, its counts are one product of its viewer matrix with itself. With
a large catalogue that matrix is nearly empty, so the pairs of each customer's titles are
counted instead, and only customers with very many titles take part in a product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Customers of a block, and titles that are counted at a time: 16 MB of matrix.
BLOCK_CUSTOMERS = 2000
BLOCK_TITLES = 2000

# Titles of a customer up to which their pairs are listed, and pairs that are listed at a time.
LISTED_TITLES = 500
LISTED_PAIRS = 4_000_000

# Titles that stand out among the viewers of a title and are kept in the model. It has at most
# so many rows per catalogue title, and does not grow with the logs.
KEPT_TITLES = 50

# Viewers that a title is thought to have had before any were seen, at the average taste.
PRIOR_VIEWERS = 20


def viewings(watch_accepted: DataFrame) -> DataFrame:
    """(customer_id, content_id): who has watched what, each pair once."""
    return watch_accepted.select("customer_id", "content_id").distinct()


def _from_product(customer: np.ndarray, title: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of titles, smaller number first, with their common viewers, by matrix products."""
    customers, customer = np.unique(customer, return_inverse=True)
    titles, title = np.unique(title, return_inverse=True)
    order = np.argsort(title, kind="stable")
    customer, title = customer[order], title[order]

    def viewers(start: int) -> np.ndarray:
        part = np.zeros((len(customers), min(BLOCK_TITLES, len(titles) - start)), np.float32)
        inside = slice(*np.searchsorted(title, [start, start + BLOCK_TITLES]))
        part[customer[inside], title[inside] - start] = 1
        return part

    for a in range(0, len(titles), BLOCK_TITLES):
        left = viewers(a)
        for b in range(a, len(titles), BLOCK_TITLES):
            common = left.T @ (left if a == b else viewers(b))
            rows, columns = np.nonzero(np.triu(common, 1) if a == b else common)
            yield titles[rows + a], titles[columns + b], common[rows, columns].astype(np.int64)


def _from_lists(customer: np.ndarray, title: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same as ``_from_product``, by listing the pairs of each customer."""
    order = np.lexsort((title, customer))
    customer, title = customer[order], title[order]
    # Each viewing is paired with the later ones of its customer.
    later = np.searchsorted(customer, customer, "right") - np.arange(len(customer)) - 1
    listed = np.cumsum(later)
    cuts = np.searchsorted(listed, np.arange(0, listed[-1] if len(listed) else 0, LISTED_PAIRS), "right")
    for start, end in zip(cuts, [*cuts[1:], len(title)]):
        lengths = later[start:end]
        first = np.repeat(np.arange(start, end), lengths)
        place = np.arange(len(first)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        pairs, common = np.unique(title[first].astype(np.int64) << 32 | title[first + place + 1], return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, common


def common_viewers(watched: DataFrame) -> DataFrame:
    """(content_id, related_content_id, common_viewers) of titles that share viewers, in both directions."""
    blocks = F.lit(watched.select(F.approx_count_distinct("customer_id")).first()[0] // BLOCK_CUSTOMERS + 1)

    def count(block: pa.Table) -> pa.Table:
        customer = np.unique(block["customer_id"].to_numpy(), return_inverse=True)[1]
        titles, title = np.unique(block["content_id"].to_numpy(), return_inverse=True)
        many = (np.bincount(customer) > LISTED_TITLES)[customer] | (len(titles) <= BLOCK_TITLES)
        found = [*_from_product(customer[many], title[many]), *_from_lists(customer[~many], title[~many])]
        rows, columns, common = (np.concatenate(values) for values in zip(*found))
        return pa.table(
            {
                "low": pa.array(titles[rows], pa.string()),
                "high": pa.array(titles[columns], pa.string()),
                "common": pa.array(common),
            }
        )

    counted = watched.groupBy(F.pmod(F.xxhash64("customer_id"), blocks).alias("block")).applyInArrow(
        count, "low string, high string, common long"
    )
    summed = counted.groupBy("low", "high").agg(F.sum("common").alias("common_viewers"))
    both = F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")), F.struct(F.col("high").alias("a"), F.col("low").alias("b")))
    return summed.select(F.explode(both).alias("pair"), "common_viewers").select(
        F.col("pair.a").alias("content_id"), F.col("pair.b").alias("related_content_id"), "common_viewers"
    )


def related_titles(watch_accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the largest share of common viewers, for each title that has any.

    The share is that of customers who watched both among those who watched at least one.
    Equal shares are ranked by ``related_content_id``.
    """
    watched = viewings(watch_accepted)
    viewers = watched.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers"))
    others = viewers.select(F.col("content_id").alias("related_content_id"), F.col("viewers").alias("other_viewers"))
    pairs = common_viewers(watched).join(viewers, "content_id").join(others, "related_content_id")
    either = F.col("viewers") + F.col("other_viewers") - F.col("common_viewers")
    best = Window.partitionBy("content_id").orderBy(F.col("similarity").desc(), "related_content_id")
    return (
        pairs.withColumn("similarity", F.col("common_viewers") / either)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("content_id", "rank", "related_content_id", "common_viewers", "similarity")
    )


def learn_tastes(watched: DataFrame, customers: int) -> DataFrame:
    """(content_id, related_content_id, excess): how much likelier a title's viewers watch another one.

    Rates of titles with few viewers are drawn towards the average.
    """
    viewers = watched.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers"))
    shares = viewers.select(F.col("content_id").alias("related_content_id"), (F.col("viewers") / customers).alias("share"))
    rate = (F.col("common_viewers") + PRIOR_VIEWERS * F.col("share")) / (F.col("viewers") + PRIOR_VIEWERS)
    rated = common_viewers(watched).join(viewers, "content_id").join(shares, "related_content_id").withColumn("excess", rate - F.col("share"))
    best = Window.partitionBy("content_id").orderBy(F.col("excess").desc(), "related_content_id")
    standing_out = rated.where("excess > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= KEPT_TITLES)
    return standing_out.select("content_id", "related_content_id", "excess")


def recommend_titles(watch_accepted: DataFrame, catalogue: DataFrame, k: int = 10) -> DataFrame:
    """``k`` catalogue titles for each viewer that they have not watched, the most promising first.

    A title's score is the share of all viewers who watched it, plus what the viewer's own
    titles add to that. Viewers who have watched nearly everything get fewer titles.
    """
    watched = viewings(watch_accepted)
    context = watched.sparkSession.sparkContext
    # The model has a few rows for each catalogue title, whatever the size of the logs.
    titles = np.array(sorted(row.content_id for row in catalogue.select("content_id").distinct().collect()), dtype=object)
    place = {title: k for k, title in enumerate(titles)}
    customers = watched.select(F.count_distinct("customer_id")).first()[0]
    popularity = np.zeros(len(titles), np.float32)
    for row in watched.groupBy("content_id").count().collect():
        popularity[place[row.content_id]] = row["count"] / customers
    # Each title's place in the sorted tastes starts where those of the title before it end.
    tastes = learn_tastes(watched, customers).toArrow()
    known = pa.array(titles, pa.string())
    own, others = (pc.index_in(tastes[name], known).to_numpy() for name in ("content_id", "related_content_id"))
    order = np.lexsort((others, own))
    starts = np.searchsorted(own[order], np.arange(len(titles) + 1))
    ranking = np.argsort(-popularity, kind="stable")
    model = context.broadcast((titles, place, popularity, ranking, starts, others[order], tastes["excess"].to_numpy()[order]))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        titles, place, popularity, ranking, starts, others, excess = model.value
        score = popularity.copy()
        for batch in batches:
            customers, ranks, chosen = [], [], []
            for customer, own in zip(batch["customer_id"].to_pylist(), batch["watched"].to_pylist()):
                seen = np.sort([place[title] for title in own])
                changed = [seen]
                for title in seen:
                    related = slice(starts[title], starts[title + 1])
                    score[others[related]] += excess[related]
                    changed.append(others[related])
                score[seen] = -1
                # All other titles keep their popularity, so only the first of them can be chosen.
                changed = np.concatenate(changed)
                candidates = np.union1d(changed, ranking[: k + len(changed)])
                best = candidates[np.argsort(-score[candidates], kind="stable")[: min(k, len(titles) - len(seen))]]
                score[changed] = popularity[changed]
                customers += [customer] * len(best)
                ranks += range(1, len(best) + 1)
                chosen += titles[best].tolist()
            yield pa.record_batch(
                [pa.array(customers, pa.string()), pa.array(ranks, pa.int32()), pa.array(chosen, pa.string())],
                ["customer_id", "rank", "content_id"],
            )

    histories = watched.groupBy("customer_id").agg(F.collect_list("content_id").alias("watched"))
    return histories.mapInArrow(recommend, "customer_id string, rank int, content_id string")
