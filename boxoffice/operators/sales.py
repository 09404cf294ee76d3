"""How ticket sales build up, what they will reach, and whom sponsors reach with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.functions.columns import as_date
from boxoffice.sources.tables import State

MONEY_SUM = "decimal(18,2)"
# How many average past showings the forecast of a showing counts along with its own sales.
PRIOR_SHOWINGS = 0.1
SKETCH_BITS = 14  # a standard error below 1 %


def sales_curve(state: State) -> DataFrame:
    """Tickets and revenue per showing and day of sale, with running totals.

    Tickets are summed up by day first, so the running totals only see a row per showing and day.
    """
    days = (state.tickets.withColumn("sale_date", F.to_date("registration_date")).groupBy("id_event", "sale_date")
            .agg(F.count("*").alias("tickets"), F.sum("purchase_price").alias("revenue")))
    to_date = Window.partitionBy("id_event").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(state.showing.select("id_event", "event_date"), "id_event")
            .select("id_event", "sale_date", F.datediff("event_date", "sale_date").cast("bigint").alias("days_before"), "tickets",
                    F.col("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("tickets").over(to_date).alias("tickets_to_date"),
                    F.sum("revenue").over(to_date).cast(MONEY_SUM).alias("revenue_to_date")))


def forecast_sales(state: State, as_of) -> DataFrame:
    """Tickets that each showing from ``as_of`` on will have sold by its date.

    Past showings tell which share of its tickets a showing has usually sold so many days ahead.
    A coming showing's sales so far are scaled up by that share. As few early sales say little,
    a small part of an average past showing counts along with them. Only tickets bought before
    ``as_of`` are used, and a forecast is kept between the sales so far and the seats.
    """
    day = as_date(as_of)
    known = state.tickets.where(F.to_date("registration_date") < day).select("id_event", F.to_date("registration_date").alias("sale_date"))
    shows = state.showing.select("id_event", "event_date", "max_seats")
    past = shows.where(F.col("event_date") < day)
    sold = past.join(known, "id_event").groupBy(F.greatest(F.datediff("event_date", "sale_date"), F.lit(0)).alias("ahead")).agg(
        F.count("*").alias("tickets"))
    coming = (shows.where(F.col("event_date") >= day).join(known.groupBy("id_event").agg(F.count("*").alias("so_far")), "id_event", "left")
              .withColumn("so_far", F.coalesce("so_far", F.lit(0))).withColumn("ahead", F.datediff("event_date", day)))
    # One row for each number of days, whatever the sales: small enough for one task.
    days = sold.withColumn("coming", F.lit(False)).unionByName(
        coming.select("ahead", F.lit(0).alias("tickets"), F.lit(True).alias("coming")).distinct())
    earlier = Window.orderBy(F.desc("ahead")).rangeBetween(Window.unboundedPreceding, -1)
    share = days.select("ahead", "coming", (F.coalesce(F.sum("tickets").over(earlier), F.lit(0)) / F.sum("tickets").over(Window.partitionBy())).alias("share"))
    average = past.agg(F.count("*").alias("past")).join(sold.agg(F.sum("tickets").alias("sold"))).select((F.col("sold") / F.col("past")).alias("average"))
    usual = share.where("coming").join(F.broadcast(average)).select("ahead", F.coalesce("share", F.lit(1.0)).alias("share"), F.coalesce("average", F.lit(0.0)).alias("average"))
    prior = F.lit(PRIOR_SHOWINGS)
    total = (F.col("so_far") + prior * F.col("average")) / (F.col("share") + prior)
    expected = F.col("so_far") + (1 - F.col("share")) * total
    return coming.join(usual, "ahead").select(
        "id_event", "event_date", F.col("so_far").cast("bigint").alias("tickets_so_far"),
        F.least(expected, F.greatest("max_seats", "so_far").cast("double")).alias("tickets_expected"))


def sponsor_reach(state: State) -> DataFrame:
    """How many people each sponsor's showings reached, and what one of them cost.

    People are counted with sketches, one per showing, which are merged per sponsor: a popular
    showing's tickets are read once, however many sponsors it has.
    """
    people = state.registration.groupBy("id_event").agg(F.hll_sketch_agg("id_participant", SKETCH_BITS).alias("people"))
    contracts = state.contracts.join(state.showing.select("id_event"), "id_event", "left_semi").join(people, "id_event", "left")
    sums = contracts.groupBy("id_sponsor").agg(F.count("*").alias("showings"), F.sum("contract_value").alias("total_value"),
                                               F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reached"))
    value, reached = F.coalesce("total_value", F.lit(0)).cast(MONEY_SUM), F.coalesce("reached", F.lit(0)).cast("double")
    return state.sponsor.select("id_sponsor", "sponsor_name").join(sums, "id_sponsor", "left").select(
        "id_sponsor", "sponsor_name", F.coalesce("showings", F.lit(0)).alias("showings"), value.alias("total_value"),
        reached.alias("people_reached"), F.when(reached > 0, value.cast("double") / reached).alias("cost_per_person"))
