"""Declared schemas of the raw input tables.

Reading with a declared schema keeps a job from silently accepting a file
whose columns changed type; Parquet files whose footer disagrees fail the scan.
"""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_DATE, _TS, _B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS = {
    "game_releases": _schema(
        ("name", _S), ("platform", _S), ("year_of_release", _D), ("genre", _S),
        ("na_sales", _D), ("eu_sales", _D), ("jp_sales", _D), ("other_sales", _D),
        ("critic_score", _D), ("user_score", _S), ("rating", _S),
    ),
    "players": _schema(
        ("player_id", _L), ("nickname", _S), ("race", _S), ("character_class", _S),
        ("server", _S), ("level", _I), ("registered_on", _DATE), ("payer", _I),
    ),
    "item_purchases": _schema(
        ("transaction_id", _L), ("player_id", _L), ("purchase_ts", _TS),
        ("item_code", _I), ("amount", _D), ("seller_id", _S),
    ),
    "shows": _schema(
        ("event_id", _L), ("event_name", _S), ("event_type_main", _S),
        ("event_type_description", _S), ("organizers", _S), ("region_name", _S),
        ("city_name", _S), ("city_id", _I), ("venue_id", _I),
    ),
    "ticket_orders": _schema(
        ("order_id", _L), ("user_id", _S), ("created_dt_msk", _TS), ("event_id", _L),
        ("device_type_canonical", _S), ("currency_code", _S), ("service_name", _S),
        ("age_limit", _I), ("tickets_count", _I), ("revenue", _D), ("total", _D),
    ),
    "fx_rates": _schema(
        ("rate_date", _DATE), ("currency", _S), ("nominal", _I), ("rate", _D),
    ),
    "ab_participants": _schema(
        ("user_id", _S), ("ab_test", _S), ("group_name", _S), ("device", _S),
        ("region", _S), ("first_date", _DATE),
    ),
    "ab_events": _schema(
        ("user_id", _S), ("event_dt", _TS), ("event_name", _S), ("details", _D),
    ),
    "show_offers": _schema(
        ("offer_id", _L), ("event_id", _L), ("price_zone", _S), ("seats", _I), ("price", _D),
    ),
    "venues": _schema(
        ("venue_id", _L), ("name", _S), ("category", _S), ("address", _S),
        ("district", _S), ("hours", _S), ("lat", _D), ("lng", _D), ("rating", _D),
        ("price", _S), ("avg_bill", _S), ("chain", _I), ("seats", _D),
    ),
    "startups": _schema(
        ("company_id", _L), ("name", _S), ("category_code", _S), ("status", _S),
        ("founded_at", _DATE), ("closed_at", _DATE), ("domain", _S),
        ("country_code", _S),
    ),
    "funding_rounds": _schema(
        ("funding_round_id", _L), ("company_id", _L), ("funded_at", _DATE),
        ("funding_round_type", _S), ("raised_amount", _D),
        ("pre_money_valuation", _D), ("participants", _I),
    ),
    "listings": _schema(
        ("listing_id", _L), ("total_images", _I), ("last_price", _D),
        ("total_area", _D), ("first_day_exposition", _TS), ("rooms", _I),
        ("ceiling_height", _D), ("floors_total", _D), ("living_area", _D),
        ("floor", _I), ("is_apartment", _B), ("studio", _B), ("open_plan", _B),
        ("kitchen_area", _D), ("balcony", _D), ("locality_name", _S),
        ("airports_nearest", _D), ("city_centers_nearest", _D),
        ("parks_around3000", _D), ("ponds_around3000", _D),
        ("days_exposition", _D),
    ),
}
