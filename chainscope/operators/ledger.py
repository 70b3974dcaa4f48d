"""Ledger operators: exclusions, daily flows, balances, top holders and address labels.

Amounts are exact ``DECIMAL(38,0)`` token units, so an emptied account sums to
exactly zero and leaves the holder set. A null amount counts as 0.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.ranking import top_n_per_group

AMOUNT = "decimal(38,0)"

# The date of everything before the days asked for.
HISTORY = "0001-01-01"
# A sum of amounts below this is exact, with room for the rounding of the estimate.
SUMMABLE = 9e37


def _lowered(addresses: Iterable[str]) -> list[str]:
    return sorted({a.lower() for a in addresses if a is not None})


def exclude_transfers(ledger: DataFrame, addresses: Iterable[str] = ()) -> DataFrame:
    """Ledger rows whose sender and receiver are both outside the exclusion list (lower-cased)."""
    listed = _lowered(addresses)
    if not listed:
        return ledger
    return ledger.filter(~F.col("address_from").isin(*listed) & ~F.col("address_to").isin(*listed))


def exclude_transfers_by_table(ledger: DataFrame, addresses: DataFrame, by: list[str] = ()) -> DataFrame:
    """As ``exclude_transfers`` with the list as a DataFrame (optionally per ``by`` key, e.g. asset)."""
    listed = addresses.select(*by, F.lower("address").alias("_a")).distinct()
    keys = list(by)
    out = ledger.join(listed.withColumnRenamed("_a", "address_from"), [*keys, "address_from"], "left_anti")
    return out.join(listed.withColumnRenamed("_a", "address_to"), [*keys, "address_to"], "left_anti")


def legs(ledger: DataFrame) -> DataFrame:
    """Two rows per transfer: the receiver's inflow and the sender's outflow."""
    amt = F.coalesce(F.col("amount"), F.lit(0).cast(AMOUNT))
    zero = F.lit(0).cast(AMOUNT)
    both = F.array(
        F.struct(F.col("address_to").alias("address"), amt.alias("inflow"), zero.alias("outflow")),
        F.struct(F.col("address_from").alias("address"), zero.alias("inflow"), amt.alias("outflow")),
    )
    return ledger.select("asset", "date", F.inline(both))


def daily_net_flow(ledger: DataFrame, exclude: Iterable[str] = (), since=None) -> DataFrame:
    """Inflow, outflow and net per (asset, date, address); a self-transfer counts both ways.

    One aggregation over both legs; partial aggregation before the shuffle
    collapses hot addresses early. With ``since``, all that moved before that
    day is dated ``HISTORY``, so that an address brings one row for it and not one a day. Days stay
    apart if an asset's earlier amounts sum to so much that some sums could have no exact value.
    """
    kept = exclude_transfers(ledger, exclude)
    if since is not None:
        past = F.col("date") < F.lit(dates.to_date(since))
        moved = kept.filter(past).groupBy("asset").agg(F.sum(F.col("amount").cast("double")).alias("moved"))
        if moved.filter(F.col("moved") >= SUMMABLE).isEmpty():
            kept = kept.withColumn("date", F.when(past, F.lit(HISTORY).cast("date")).otherwise(F.col("date")))
    agg = (legs(kept).groupBy("asset", "date", "address")
           .agg(F.try_sum("inflow").alias("inflow"), F.try_sum("outflow").alias("outflow")))
    return agg.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(AMOUNT))


def holders_as_of(ledger: DataFrame, as_of="2024-06-30") -> DataFrame:
    """Positive balances per (asset, address) at the end of ``as_of`` (UTC)."""
    day = dates.to_date(as_of)
    flows = legs(ledger.filter(F.col("date") <= F.lit(day)))
    bal = flows.groupBy("asset", "address").agg(
        (F.try_sum("inflow") - F.try_sum("outflow")).cast(AMOUNT).alias("balance"))
    return bal.filter(F.col("balance") > 0)


def balance_age(ledger: DataFrame, as_of="2024-06-30") -> DataFrame:
    """Each asset's balances at the end of ``as_of`` by the month in which holders received them.

    The units received longest ago leave first, so a balance consists of the latest units received. A transfer to
    oneself receives nothing. ``holders`` counts the addresses that still hold units of the month, and ``share`` is
    the month's part of all balances. Transfers are summed by address and month before anything is ordered, so a
    busy address brings one row a month.
    """
    moved = ledger.filter((F.col("date") <= F.lit(dates.to_date(as_of))) & ~F.col("address_from").eqNullSafe(F.col("address_to")))
    months = (legs(moved).groupBy("asset", "address", F.trunc("date", "month").alias("received_month"))
              .agg(F.try_sum("inflow").alias("inflow"), F.try_sum("outflow").alias("outflow")))
    holder = Window.partitionBy("asset", "address")
    later = holder.orderBy(F.col("received_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = (F.try_sum("inflow").over(holder) - F.try_sum("outflow").over(holder)).cast(AMOUNT)
    held = months.select("asset", "received_month", "inflow", total.alias("_balance"),
                         F.coalesce(F.try_sum("inflow").over(later), F.lit(0).cast(AMOUNT)).alias("_later"))
    units = F.least(F.col("inflow"), F.col("_balance") - F.col("_later"))
    ages = (held.withColumn("_units", units).filter((F.col("_balance") > 0) & (F.col("_units") > 0))
            .groupBy("asset", "received_month")
            .agg(F.sum(F.col("_units").cast("double")).alias("amount"), F.count(F.lit(1)).alias("holders")))
    return ages.withColumn("share", F.col("amount") / F.sum("amount").over(Window.partitionBy("asset")))


def overflowing_holders(ledger: DataFrame, as_of="2024-06-30") -> DataFrame:
    """Addresses whose receipts or payments up to ``as_of`` sum to over 38 digits, with both sums as doubles.

    Their balance can't be stated exactly, so ``holders_as_of`` leaves them out.
    """
    flows = legs(ledger.filter(F.col("date") <= F.lit(dates.to_date(as_of))))
    sums = flows.groupBy("asset", "address").agg(
        F.try_sum("inflow").isNull().alias("_in"), F.try_sum("outflow").isNull().alias("_out"),
        F.sum(F.col("inflow").cast("double")).alias("inflow"), F.sum(F.col("outflow").cast("double")).alias("outflow"))
    return sums.filter(F.col("_in") | F.col("_out")).drop("_in", "_out")


def top_holders(holders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest balances per asset, ties by address; skew-proof salted top-n."""
    order = [F.col("balance").desc(), F.col("address").asc()]
    top = top_n_per_group(holders, ["asset"], order, n, salt_columns=["address"])
    return top.select("asset", "rank", "address", "balance")


def addresses_of(ledger: DataFrame) -> DataFrame:
    """Distinct lower-cased addresses occurring as sender or receiver."""
    return ledger.select(F.explode(F.array(F.lower("address_from"), F.lower("address_to"))).alias("address")).distinct()


def label_addresses(addresses: DataFrame, bytecode: DataFrame) -> DataFrame:
    """"contract" when known bytecode other than ``0x`` exists for the address, else "address"."""
    code = bytecode.select(F.lower("address").alias("address"), "code")
    return (addresses.join(code, "address", "left")
            .select(*addresses.columns, F.when(F.col("code").isNotNull() & (F.col("code") != "0x"), "contract")
                    .otherwise("address").alias("label")))


def clean_ledger(ledger: DataFrame, bytecode: DataFrame, as_of="2024-06-30", top: int = 20,
                 traceback: Iterable[str] = (), exclude: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Holder balances without exchange and pool contracts.

    Contracts among each asset's top holders are detected from bytecode.
    Transfers touching a traceback address are dropped entirely, so depositors
    keep what they moved in; excluded and detected addresses then lose only
    their own balance rows. Returns (balances, removed) where ``removed`` lists
    per asset the detected, excluded and traceback addresses.
    """
    holders = holders_as_of(ledger, as_of)
    tops = top_holders(holders, top)
    detected = (label_addresses(tops.select("asset", "address"), bytecode)
                .filter(F.col("label") == "contract").select("asset", "address").distinct())
    traced = _lowered(traceback)
    kept = exclude_transfers(ledger, traced)
    rebuilt = holders_as_of(kept, as_of)
    excluded = _lowered(exclude)
    if excluded:
        rebuilt = rebuilt.filter(~F.col("address").isin(*excluded))
    balances = rebuilt.join(detected, ["asset", "address"], "left_anti")
    assets = ledger.select("asset").distinct()
    listed = [(a, "excluded") for a in excluded] + [(a, "traceback") for a in traced]
    removed = detected.withColumn("reason", F.lit("detected"))
    if listed:
        spark = ledger.sparkSession
        fixed = spark.createDataFrame(listed, "address string, reason string")
        removed = removed.unionByName(_per_asset(assets, fixed))
    return balances.select("asset", "address", "balance"), removed


def _per_asset(assets: DataFrame, fixed: DataFrame) -> DataFrame:
    """Pair each asset with a short, parameter-given address list (a broadcast equi-join on a constant)."""
    return (assets.withColumn("_one", F.lit(1))
            .join(F.broadcast(fixed.withColumn("_one", F.lit(1))), "_one")
            .select("asset", "address", "reason"))


def resolve_asset_ids(names: DataFrame, directory: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Asset name -> market-data id: override first, else case-insensitive directory match, else the name.

    Among several directory entries with the same lower-cased name the greatest id wins.
    """
    spark = names.sparkSession
    wanted = names.select("name").distinct()
    by_lower = directory.groupBy(F.lower("name").alias("_lname")).agg(F.max("coin_id").alias("_dir_id"))
    out = wanted.join(by_lower, F.lower(wanted["name"]) == by_lower["_lname"], "left")
    pairs = list((overrides or {}).items())
    if pairs:
        ov = spark.createDataFrame(pairs, "name string, _ov_id string")
        out = out.join(F.broadcast(ov), "name", "left")
    else:
        out = out.withColumn("_ov_id", F.lit(None).cast("string"))
    return out.select("name", F.coalesce("_ov_id", "_dir_id", "name").alias("coin_id"))


def daily_transfer_value(ledger: DataFrame, prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """USD value moved per asset and day, each transfer at the latest price at or before its time.

    Prices are first gathered into one row per asset and day: the day's own
    points and the last price before it, however old. Transfers then look up
    that row by asset and day, so none is sorted against the price series.
    Assets without a quote have 18 decimals; null and NaN prices don't count.
    """
    points = (prices.filter(F.col("coin_id").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
              .groupBy(F.col("coin_id").alias("asset"), F.to_date("ts").alias("date"))
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_millis("ts").alias("at"), "price"))).alias("_points")))
    earlier = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    closing = F.try_element_at("_points", F.lit(-1))["price"]
    days = (ledger.select("asset", "date").distinct().join(points, ["asset", "date"], "full")
            .select(F.col("asset").alias("_asset"), F.col("date").alias("_date"), "_points",
                    F.last(closing, ignorenulls=True).over(earlier).alias("_before")))
    scale = quotes.groupBy(F.col("coin_id").alias("_coin")).agg(F.max("decimals").alias("_decimals"))
    valued = (ledger.select("asset", "date", "time_stamp", "amount")
              .join(days, F.col("asset").eqNullSafe(F.col("_asset")) & F.col("date").eqNullSafe(F.col("_date")), "left")
              .join(scale, F.col("asset") == F.col("_coin"), "left"))
    passed = F.filter("_points", lambda p: p["at"] <= F.col("time_stamp") * 1000)
    price = F.coalesce(F.try_element_at(passed, F.lit(-1))["price"], F.col("_before"))
    units = F.col("amount").cast("double") / F.pow(F.lit(10.0), F.coalesce("_decimals", F.lit(18)))
    return (valued.select("asset", "date", "amount", (units * price).alias("_usd")).groupBy("asset", "date")
            .agg(F.count("amount").alias("transfers"), F.count("_usd").alias("priced"), F.sum("_usd").alias("usd")))
