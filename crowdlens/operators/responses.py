"""The collection job over landed responses.

A landed response is one row of ``responses(run_id, source, name, collected_at,
http_status, body, error)``.  The collector's per-request work becomes a few
filters and projections over that table:

* success: status 100-399 and a body that parses as JSON (a place-search body
  must be a JSON object); anything else fails that target only;
* raw place and population rows for the successes, archive keys for their
  payloads, and one error row per failure with credentials stripped;
* one report row per run.

Only the report groups rows; everything else is a narrow, shuffle-free pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions import json as J
from crowdlens.functions.clock import utc_clock, utc_date

PLACES = "google_places"
POPULATION = "seoul_population"
PLACES_RAW_SOURCE = "google_places_text_search"
POPULATION_RAW_SOURCE = "seoul_citydata_ppltn"

RESPONSE_KEY = ["run_id", "source", "name", "collected_at"]

# Place search request as the collector sends it: endpoint path, fixed body
# fields and the response field mask.
PLACES_PATH = "v1/places:searchText"
PLACES_LANGUAGE = "ko"
PLACES_REGION = "KR"
PLACES_FIELD_MASK = ("places.id,places.displayName,places.formattedAddress,places.location,"
                     "places.types,places.rating,places.userRatingCount")
# Area population request path; rows 1-5 of the named area.
POPULATION_PATH_PREFIX = "json/citydata_ppltn/1/5/"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Rows landed twice count once.  Copies agree on the response identity.

    Written as a grouping with one ``first`` per column (copies are equal rows,
    so any copy's values are the values): columns a job never reads are pruned
    from the shuffle one by one.
    """
    rest = [c for c in responses.columns if c not in RESPONSE_KEY]
    return (responses.groupBy(*RESPONSE_KEY).agg(*[F.first(c).alias(c) for c in rest])
            .select(*responses.columns))


def parses(body: Column) -> Column:
    return J.is_valid(body)


def is_object_text(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def answered(status: Column | None = None) -> Column:
    """True when the status is 2xx/3xx, whatever the body holds."""
    status = F.col("http_status") if status is None else status
    return F.coalesce(status.between(100, 399), F.lit(False))


def success(status: Column | None = None, body: Column | None = None,
            source: Column | None = None) -> Column:
    """True when the fetch succeeded: 2xx/3xx status and a usable JSON body."""
    body = F.col("body") if body is None else body
    source = F.col("source") if source is None else source
    shape_ok = (source != F.lit(PLACES)) | is_object_text(body)
    return answered(status) & parses(body) & F.coalesce(shape_ok, F.lit(False))


def scrub_urls(text: Column) -> Column:
    """Replace every ``http://``/``https://`` run up to white space by ``<url>``."""
    return F.regexp_replace(text, r"https?://\S*", "<url>")


def error_text(status: Column | None = None, body: Column | None = None,
               error: Column | None = None) -> Column:
    """Why a failed fetch failed, with no credential-bearing URL left in it."""
    status = F.col("http_status") if status is None else status
    body = F.col("body") if body is None else body
    error = F.col("error") if error is None else error
    return (F.when(error.isNotNull(), scrub_urls(error))
            .when(status >= 400, F.concat(F.lit("HTTP "), status.cast("string")))
            .when(~parses(body), F.lit("invalid JSON"))
            .otherwise(F.lit("unexpected payload")))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Objects with repeated keys are valid JSON; set the session to read them so."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def judge(responses: DataFrame) -> DataFrame:
    """Add ``ok`` and ``error`` (NULL on successes); landed copies stay, so streams can use it too."""
    allow_repeated_keys(responses.sparkSession)
    ok = success()
    return responses.select("run_id", "source", "name", "collected_at", "http_status", "body",
                            ok.alias("ok"), F.when(~ok, error_text()).alias("error"))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``ok`` and ``error`` (NULL on successes) and drop landed copies.

    The outcome is computed before the dedupe (copies are identical rows, so
    it is the same either way): jobs that only count outcomes then shuffle
    keys and flags, and the response bodies never leave the scan.
    """
    return distinct_responses(judge(responses))


def response_errors(responses: DataFrame) -> DataFrame:
    """One row per failed response, both sources in one list."""
    return (classify(responses).where(~F.col("ok"))
            .select("run_id", "source", "name", "collected_at", "http_status", "error"))


def first_place_id(body: Column) -> Column:
    """The string ``id`` of the first element of ``places`` in a valid body; later hits are not consulted."""
    first = F.try_variant_get(J.parse_checked(body), "$.places[0]", "variant")
    return J.as_string(J.field(first, "$.id"))


def place_search_raw(classified: DataFrame) -> DataFrame:
    """Raw place-search rows for successful place responses."""
    return (classified.where(F.col("ok") & (F.col("source") == PLACES))
            .select("run_id", "collected_at", F.col("name").alias("query"),
                    first_place_id(F.col("body")).alias("place_id"),
                    F.col("body").alias("raw_json"),
                    F.lit(PLACES_RAW_SOURCE).alias("source"),
                    utc_date(F.col("collected_at")).alias("collected_date")))


def population_raw(classified: DataFrame) -> DataFrame:
    """Raw population rows for successful population responses; payload kept as received."""
    return (classified.where(F.col("ok") & (F.col("source") == POPULATION))
            .select("run_id", "collected_at", F.col("name").alias("area_name"),
                    F.col("body").alias("raw_json"),
                    F.lit(POPULATION_RAW_SOURCE).alias("source"),
                    utc_date(F.col("collected_at")).alias("collected_date")))


def safe_name(name: Column) -> Column:
    """Object-name-safe target name: '/' and space become '_'."""
    return F.translate(name, "/ ", "__")


def archive_key(source: Column, name: Column, collected_at: Column) -> Column:
    """``raw/source=S/date=D/hour=HH/NAME-yyyyMMddTHHmmssZ.json`` in UTC."""
    clock = utc_clock(collected_at)
    return F.concat(
        F.lit("raw/source="), source,
        F.lit("/date="), F.date_format(clock, "yyyy-MM-dd"),
        F.lit("/hour="), F.date_format(clock, "HH"),
        F.lit("/"), safe_name(name), F.lit("-"),
        F.date_format(clock, "yyyyMMdd'T'HHmmss'Z'"), F.lit(".json"))


def archive_rows(classified: DataFrame) -> DataFrame:
    """Successful responses with their archive object key and payload."""
    clock = utc_clock(F.col("collected_at"))
    return (classified.where(F.col("ok"))
            .select("run_id", "source", "name", "collected_at",
                    archive_key(F.col("source"), F.col("name"), F.col("collected_at")).alias("object_key"),
                    F.date_format(clock, "yyyy-MM-dd").alias("date"),
                    F.date_format(clock, "HH").alias("hour"),
                    F.col("body").alias("payload")))


def run_report(classified: DataFrame) -> DataFrame:
    """One report row per run: successes per source, the error list and a status code.

    A run holds one row per configured target, so the lists are bounded by the
    target list, not by the data volume.
    """
    order = [F.col("collected_at"), F.col("name")]
    ok_places = F.when(F.col("ok") & (F.col("source") == PLACES), F.struct(*order))
    ok_pop = F.when(F.col("ok") & (F.col("source") == POPULATION), F.struct(*order))
    failed = F.when(~F.col("ok"), F.struct(*order, F.col("source"), F.col("error")))
    report = (classified.groupBy("run_id")
              .agg(F.min("collected_at").alias("collected_at"),
                   F.array_sort(F.collect_list(ok_places)).alias("p"),
                   F.array_sort(F.collect_list(ok_pop)).alias("s"),
                   F.array_sort(F.collect_list(failed)).alias("e")))
    errors = F.transform(F.col("e"), lambda x: F.struct(x["source"].alias("source"), x["name"].alias("name"),
                                                        x["error"].alias("error")))
    return report.select(
        "run_id", "collected_at",
        F.transform(F.col("p"), lambda x: x["name"]).alias(PLACES),
        F.transform(F.col("s"), lambda x: x["name"]).alias(POPULATION),
        errors.alias("errors"),
        F.when(F.size("e") > 0, F.lit(207)).otherwise(F.lit(200)).cast("int").alias("status_code"))


def percent_encode_path(text: Column) -> Column:
    """Percent-encode UTF-8 text for a URL path, leaving ``A-Za-z0-9_.-~/``."""
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def request_plan(targets: DataFrame) -> DataFrame:
    """One request description per configured target; no key or host is included."""
    distinct = targets.where(F.col("source").isin(PLACES, POPULATION)).select("source", "name").distinct()
    is_places = F.col("source") == PLACES
    body = F.to_json(F.struct(F.col("name").alias("textQuery"), F.lit(PLACES_LANGUAGE).alias("languageCode"),
                              F.lit(PLACES_REGION).alias("regionCode")))
    return distinct.select(
        "source", "name",
        F.when(is_places, F.lit("POST")).otherwise(F.lit("GET")).alias("method"),
        F.when(is_places, F.lit(PLACES_PATH))
         .otherwise(F.concat(F.lit(POPULATION_PATH_PREFIX), percent_encode_path(F.col("name")))).alias("path"),
        F.when(is_places, body).alias("request_body"),
        F.when(is_places, F.lit(PLACES_FIELD_MASK)).alias("field_mask"))
