"""SQL statement of the campaign parsing rules, for checking jobs on an SQL engine.

``PARSED_CAMPAIGNS_CTE`` defines the view ``parsed`` over ``campaign_topic``:
one row per record with its position and the eight parsed fields, following the
same rules as :func:`adpulse.functions.campaign_json.campaign_struct`. Job
modules prefix their own reference SQL with it.
"""

from __future__ import annotations


def _string_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') "
        f"WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract(j, '$.{name}') AS VARCHAR) END AS {name}"
    )


def _time_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(CAST(json_extract(j, '$.{name}') AS VARCHAR) AS BIGINT) END AS {name}"
    )


PARSED_CAMPAIGNS_CTE = (
    "decoded AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", TRY(decode(value)) AS s "
    "FROM campaign_topic), "
    "objects AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "CASE WHEN json_valid(s) THEN (CASE WHEN json_type(s) = 'OBJECT' THEN s END) END AS j FROM decoded), "
    "parsed AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    + ", ".join(
        [
            _string_field("restaurant_id"),
            _string_field("adv_campaign_id"),
            _string_field("adv_campaign_content"),
            _string_field("adv_campaign_owner"),
            _string_field("adv_campaign_owner_contact"),
            _time_field("adv_campaign_datetime_start"),
            _time_field("adv_campaign_datetime_end"),
            _time_field("datetime_created"),
        ]
    )
    + " FROM objects)"
)
