"""Parsing and validation of raw match documents.

The raw JSON is by far the largest input, so it is parsed once, at read time, and only for the
participant fields that a job requests. Downstream steps use those typed fields instead of the JSON.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.clock import from_epoch_millis
from scrimlake.functions.names import UNKNOWN, extract_patch
from scrimlake.functions.rosters import STAT_FIELDS
from scrimlake.operators.partitions import ensure_min_parallelism
from scrimlake.operators.ranking import first_per_key
from scrimlake.sources.inputs import Inputs
from scrimlake.sources.schemas import MATCH_DOCS, NAME_LENGTH

HTTP_OK = 200

# The ranked solo/duo and ranked flex queues.
RANKED_QUEUES = (420, 440)

ITEM_FIELDS = tuple(f"item{slot}" for slot in range(8))
DAMAGE_FIELD = "totalDamageDealtToChampions"
PARTICIPANT_TYPES = {
    "puuid": "string",
    "win": "boolean",
    "championName": "string",
    "lane": "string",
    "teamId": "int",
    **dict.fromkeys((*ITEM_FIELDS, *STAT_FIELDS, DAMAGE_FIELD), "int"),
    "perks": "struct<styles array<struct<selections array<struct<perk int>>>>>",
}

_VALIDATED_FIELDS = ("championName", "lane")
_BODY_KEY = uuid.uuid4().hex
_SEAL_KEY = uuid.uuid4().hex
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_json_body(df: DataFrame, schema: str) -> DataFrame:
    """Parse the JSON in `body` into a `doc` column with `schema`, and add a `well_formed` flag.

    A value of the wrong type is parsed as null and leaves the rest of the document intact. `doc`
    is only meaningful when `well_formed` is true.

    `from_json` ignores trailing content after the first value, so the body is wrapped in an
    envelope: an array that must parse to one element, inside a map that must parse to its two
    sentinel keys. A body cannot spoof the keys, because they are regenerated on every run.
    `from_json` also reports type mismatches the same way as syntax errors, so the few bodies with
    an error are parsed again as strings.
    """
    prefix = f'{{"docs":{{"{_BODY_KEY}":['
    suffix = f'],"{_SEAL_KEY}":[]}}}}'
    envelope = F.concat(F.lit(prefix), F.col("body"), F.lit(suffix))

    def parse_as(dtype: str) -> Column:
        return F.from_json(
            envelope, f"docs map<string, array<{dtype}>>, error string", _STRICT_JSON
        )

    def is_valid_parse(parsed: Column) -> Column:
        keys_match = F.map_keys(parsed["docs"]) == F.lit([_BODY_KEY, _SEAL_KEY])
        return (
            keys_match
            & parsed["error"].isNull()
            & (F.size(parsed["docs"][_BODY_KEY]) == 1)
        )

    well_formed = is_valid_parse(F.col("parsed")) | F.exists(
        F.array(parse_as("string")), is_valid_parse
    )
    # Exploding a single-element array stops Catalyst from inlining the parse in downstream filters.
    return df.withColumn("parsed", F.explode_outer(F.array(parse_as(schema)))).select(
        *df.columns,
        F.get(F.col("parsed.docs")[_BODY_KEY], 0).alias("doc"),
        well_formed.eqNullSafe(True).alias("well_formed"),
    )


def parse_fetches(fetches_df: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse each fetch, adding the match-level columns, `participants` and `defect`.

    `defect` is null for a valid fetch. Otherwise it is the first failed check, in this order:
    'fetch_failed', 'bad_json', 'missing_field', 'too_long'. Each participant includes the champion,
    the lane and the requested `fields`. Supports both batch and streaming DataFrames.
    """
    selected_fields = dict.fromkeys((*_VALIDATED_FIELDS, *fields))
    participant_ddl = ", ".join(
        f"{field} {PARTICIPANT_TYPES[field]}" for field in selected_fields
    )
    schema = f"""struct<info struct<
        gameCreation bigint, gameDuration int, gameVersion string, gameMode string, queueId int,
        participants array<struct<{participant_ddl}>>>>"""
    info = F.col("doc.info")
    return read_json_body(fetches_df, schema).select(
        *fetches_df.columns,
        _classify_defect(info).alias("defect"),
        extract_patch(info["gameVersion"]).alias("patch_id"),
        from_epoch_millis(info["gameCreation"]).alias("datetime"),
        info["gameDuration"].cast("double").alias("game_duration"),
        _classify_game_mode(info["gameMode"], info["queueId"]).alias("game_mode"),
        info["participants"].alias("participants"),
    )


def is_valid_fetch() -> Column:
    """Return a predicate for parsed fetches that passed validation."""
    return F.col("defect").isNull()


def parse_valid_fetches(fetches_df: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return the valid fetches, parsed and without the raw body. Matches are not deduplicated."""
    http_ok_df = fetches_df.filter(F.col("status") == HTTP_OK)
    return (
        parse_fetches(http_ok_df, fields)
        .filter(is_valid_fetch())
        .drop("body", "status", "defect")
    )


def deduplicate_fetches(valid_df: DataFrame) -> DataFrame:
    """Keep the earliest valid fetch for each match."""
    return first_per_key(valid_df, ["match_id"], ["fetch_id"])


def read_match_documents(inputs: Inputs, fields: Iterable[str] = ()) -> DataFrame:
    """Return one parsed document for each match that has a valid fetch."""
    return deduplicate_fetches(parse_valid_fetches(read_landed_fetches(inputs), fields))


def read_landed_fetches(inputs: Inputs) -> DataFrame:
    """Read all fetches, with enough partitions to parse them in parallel."""
    return ensure_min_parallelism(inputs.read(MATCH_DOCS), "fetch_id")


def _classify_game_mode(mode: Column, queue_id: Column) -> Column:
    classic_label = F.when(queue_id.isin(*RANKED_QUEUES), "Ranked").otherwise("Norms")
    return F.when(mode == "CLASSIC", classic_label).otherwise(
        F.coalesce(mode, F.lit(UNKNOWN))
    )


def _classify_defect(info: Column) -> Column:
    participants = info["participants"]
    has_missing_field = (
        info["gameCreation"].isNull()
        | info["gameDuration"].isNull()
        | info["gameVersion"].isNull()
        | participants.isNull()
    )
    names = F.concat(
        F.array("match_id", info["gameMode"]),
        *(participants[field] for field in _VALIDATED_FIELDS),
    )
    return (
        F.when(~F.col("status").eqNullSafe(HTTP_OK), "fetch_failed")
        .when(~F.col("well_formed"), "bad_json")
        .when(has_missing_field, "missing_field")
        .when(F.exists(names, lambda name: F.length(name) > NAME_LENGTH), "too_long")
    )
