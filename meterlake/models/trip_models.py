"""Trip-level models for fare, duration, tip and payment type."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.bins import log_bin
from meterlake.models import features as known
from meterlake.models.linear import (
    Features,
    FeaturesPerGroup,
    Fitted,
    fit_logistic_regression,
)
from meterlake.operators.joins import MaterializedLookup
from meterlake.schemas import CARD, CASH, CHARGE_COLUMNS, TRIP_KEY_COLUMNS, UNRECORDED
from meterlake.sources.scratch import materialize

SURCHARGES = [
    name for name in CHARGE_COLUMNS if name not in ("fare_amount", "tip_amount")
]
# Longer durations mean the meter was left running, so the extra minutes do not predict the fare.
MAX_CHARGED_MINUTES = 180.0


def fit_fares(trips: DataFrame) -> Fitted:
    """Fit a base fare, a per-mile rate and a per-minute rate for each tariff.

    Trips with implausible speeds get separate coefficients, which downweight the measure that tends
    to be wrong. The Huber loss makes the fit robust to incorrect fares.
    """
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    minutes = F.least(known.minutes(), F.lit(MAX_CHARGED_MINUTES))
    features = FeaturesPerGroup(
        {
            "kind": (known.tariff() - known.TARIFFS.start) * len(known.PACES)
            + known.classify_speed()
        },
        {"miles": miles, "minutes": minutes},
        groups=len(known.TARIFFS) * len(known.PACES),
    )
    cells = features.pooled(
        trips, fare, [log_bin(miles, 4), log_bin(minutes, 4), log_bin(fare, 8)]
    )
    return cells.fit(LinearRegression(loss="huber", maxIter=60, tol=1e-5))


def fit_log_minutes(trips: DataFrame) -> Fitted:
    """Fit a model of log duration, so distance, hour and zones have multiplicative effects.

    Trips with implausible speeds do not reflect traffic and are used only if there are no others.
    """
    miles = F.col("trip_distance")
    label = F.log(known.minutes())
    categories = {
        "length": log_bin(miles, 2),
        "hour": known.hour_of_day_type(),
        "origin": F.col("pickup_location_id"),
        "destination": F.col("dropoff_location_id"),
    }
    features = Features(categories, {"log_miles": F.log(miles)})
    cells = features.pooled(
        trips.filter(known.classify_speed() == known.PLAUSIBLE), label
    )
    if not cells.trips:
        cells = features.pooled(trips, label)
    return cells.fit(LinearRegression(**cells.ridge()))


def is_generous_tip() -> Column:
    """Return whether the tip is at least 25% of the fare."""
    return 4 * F.col("tip_amount") >= F.col("fare_amount")


def fit_generous_tips(card_trips: DataFrame) -> Fitted:
    """Fit a generous-tip classifier, excluding the tip and total from the features.

    Passengers tip on the whole bill, so the surcharge-to-fare ratio is a strong predictor.
    """
    surcharges = sum(F.zeroifnull(name) for name in SURCHARGES)
    markup = F.least(
        F.greatest(surcharges / F.col("fare_amount"), F.lit(0.0)), F.lit(1.0)
    )
    categories = {
        "markup_tenths": F.floor(10 * markup),
        "month": F.col("year_month"),
        "vendor": F.col("vendor_id"),
        "origin": F.col("pickup_location_id"),
        "time_of_day": F.floor(F.col("pickup_hour") / 3),
        "tariff": known.tariff(),
    }
    features = Features(categories, {"markup_quarters": 4 * markup})
    return fit_logistic_regression(card_trips, is_generous_tip(), features)


def fit_card_payments(trips: DataFrame) -> Fitted:
    """Fit a card versus cash classifier on trips with either payment type recorded.

    Tips would leak the label, and trips with an unrecorded payment type lack tips and most
    metadata. Only features available for those trips are used: zones, time, distance and vendor.
    """
    payment = F.col("payment_type")
    categories = {
        "origin": F.col("pickup_location_id"),
        "destination": F.col("dropoff_location_id"),
        "vendor": F.col("vendor_id"),
        "time_of_day": F.floor(known.hour_of_day_type() / 6),
        "length": log_bin(F.col("trip_distance"), 1),
    }
    return fit_logistic_regression(
        trips.filter(payment.isin(CARD, CASH)),
        payment == CARD,
        Features(categories, {}),
    )


def held_out_fares(trips: DataFrame) -> DataFrame:
    """Fit on the training set and return the holdout trips with `predicted_fare`."""
    training, holdout = known.split_by_day(trips)
    predictions = fit_fares(training).predict(holdout, "predicted_fare")
    return predictions.select(
        *TRIP_KEY_COLUMNS, "trip_distance", "fare_amount", "predicted_fare"
    )


def held_out_durations(trips: DataFrame) -> DataFrame:
    """Fit on the training set and return the holdout trips with `predicted_minutes`."""
    training, holdout = known.split_by_day(trips)
    return (
        fit_log_minutes(training)
        .predict(holdout, "log_minutes")
        .select(
            *TRIP_KEY_COLUMNS,
            "trip_distance",
            known.minutes().alias("elapsed_minutes"),
            F.exp("log_minutes").alias("predicted_minutes"),
        )
    )


def held_out_tips(trips: DataFrame) -> DataFrame:
    """Fit on the training set and return the holdout card trips with a generous-tip `probability`."""
    card_trips = trips.filter(F.col("payment_type") == CARD).dropna(subset="tip_amount")
    training, holdout = known.split_by_day(card_trips)
    return (
        fit_generous_tips(training)
        .predict(holdout, "probability")
        .select(
            *TRIP_KEY_COLUMNS,
            "fare_amount",
            is_generous_tip().alias("generous"),
            "probability",
        )
    )


def infer_payments(trips: DataFrame) -> DataFrame:
    """Impute card or cash, with a `card_probability`, for trips with an unrecorded payment type.

    Reports should sum the probabilities, as counting imputed types overstates the majority class.
    `basis` is 'tip' if a recorded tip confirms a card payment, otherwise 'model', or 'none' (with
    null predictions) if no trip records card or cash. A zero tip is evidence of cash only to the
    extent that the vendor reports tips on unrecorded payments in that month.
    """
    unrecorded = trips.filter(F.col("payment_type") == UNRECORDED)
    model = fit_card_payments(trips)
    if model.cells.trips:
        scored = model.predict(unrecorded, "chance")
    else:
        scored = unrecorded.withColumn("chance", F.lit(None).cast("double"))
    scored = _with_tip_rate(materialize(scored), trips)
    has_tip = F.col("tip_amount") > 0
    prior = F.col("chance")
    p_card_and_tip = F.when(F.isnull("tip_amount"), 0).otherwise(
        prior * F.col("tip_rate")
    )
    p_card_given_no_tip = F.try_divide(prior - p_card_and_tip, 1 - p_card_and_tip)
    posterior = F.when(has_tip, 1.0).otherwise(F.coalesce(p_card_given_no_tip, prior))
    inferred_type = (
        F.when(posterior >= 0.5, CARD).when(posterior < 0.5, CASH).cast("long")
    )
    return scored.select(
        "year_month",
        *TRIP_KEY_COLUMNS,
        "fare_amount",
        "tip_amount",
        "total_amount",
        posterior.alias("card_probability"),
        inferred_type.alias("inferred_payment_type"),
        F.when(has_tip, "tip")
        .when(posterior.isNotNull(), "model")
        .otherwise("none")
        .alias("basis"),
    )


def _with_tip_rate(scored: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `tip_rate`, the estimated share of card payments with a recorded tip per vendor and month.

    The rate is tipped trips divided by expected card trips, capped at the rate for known card trips.
    """
    tip = F.col("tip_amount")
    (card_tip_rate,) = (
        trips.filter(F.col("payment_type") == CARD)
        .agg(F.avg((tip > 0).cast("int")))
        .first()
    )
    observed_rate = F.try_divide(
        F.count_if(tip > 0), F.sum(F.when(tip.isNotNull(), F.col("chance")))
    )
    tip_rate = F.least(F.zeroifnull(observed_rate), F.lit(card_tip_rate or 0.0)).alias(
        "tip_rate"
    )
    keyed = scored.withColumn("feed", F.struct("year_month", "vendor_id"))
    return MaterializedLookup(keyed.groupBy("feed").agg(tip_rate)).attach_to(
        keyed, ["feed"]
    )


def card_share_by_month(trips: DataFrame) -> DataFrame:
    """Compute the monthly card versus cash share, with and without imputed payments."""
    payment = F.col("payment_type")
    recorded = trips.groupBy("year_month").agg(
        F.count_if(payment == CARD).alias("card_trips"),
        F.count_if(payment == CASH).alias("cash_trips"),
        F.count_if(payment == UNRECORDED).alias("unrecorded_trips"),
    )
    p_card = F.col("card_probability")
    inferred = (
        infer_payments(trips)
        .groupBy("year_month")
        .agg(F.sum(p_card).alias("likely_cards"), F.count(p_card).alias("inferred"))
    )
    card_count = F.col("card_trips")
    paid_count = F.col("card_trips") + F.col("cash_trips")
    estimated_share = F.try_divide(
        card_count + F.zeroifnull("likely_cards"), paid_count + F.zeroifnull("inferred")
    )
    return recorded.join(inferred, "year_month", "left").select(
        *recorded.columns,
        F.try_divide(card_count, paid_count).alias("recorded_card_share"),
        estimated_share.alias("estimated_card_share"),
    )
