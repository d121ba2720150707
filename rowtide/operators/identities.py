"""Identity resolution: link ids that refer to the same row or the same person."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import text, with_json_fields
from rowtide.operators.changes import get_changes_with_lsn
from rowtide.operators.graphs import resolve_chains, connected_components
from rowtide.operators.sequences import Sequences, first_after
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize

# Email addresses shared by more ids than this are treated as placeholders and excluded from matching.
MAX_IDS_PER_ADDRESS = 20


def key_change_lineage(bronze: DataFrame) -> DataFrame:
    """Return each primary key change with the row's final id after all subsequent key changes.

    A key change appears in bronze as a delete of one id and an insert of another at the same LSN.
    """
    id_exprs = {"old_id": "IF(op = 'd', id, NULL)", "new_id": "IF(op = 'c', id, NULL)"}
    key_changes = materialize(
        get_changes_with_lsn(bronze.where("op IN ('c', 'd')"))
        .groupBy("lsn")
        .agg(
            *(
                F.expr(f"IF(min({expr}) = max({expr}), min({expr}), NULL) AS {name}")
                for name, expr in id_exprs.items()
            )
        )
        .where("old_id <> new_id")
    )
    # A key change's successor is the next one in LSN order whose old id matches its new id.
    key_events = key_changes.selectExpr(
        "lsn", "stack(2, old_id, false, new_id, true) AS (id, arrives)"
    )
    inserts = (
        Sequences.of(key_events, ["id"], ["lsn"])
        .scan(successor=first_after("IF(arrives, NULL, lsn)"))
        .rows.where("arrives")
    )
    final_ids = resolve_chains(
        inserts.selectExpr("lsn AS node", "successor", "id AS payload")
    )
    return key_changes.join(
        final_ids.selectExpr("node AS lsn", "payload AS final_id", "hops"), "lsn"
    )


def identity_groups(
    bronze: DataFrame, max_ids_per_address: int = MAX_IDS_PER_ADDRESS
) -> DataFrame:
    """Group ids connected by a shared current or historical email address.

    Each id is linked to the minimum id for its address, so the edge count is linear rather than quadratic.
    """
    events = bronze.where("id IS NOT NULL")
    normalized_address = f"translate(trim(email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    id_addresses = materialize(
        with_json_fields(events, "after_json", email=text("email"))
        .selectExpr(
            "id", f"IF(contains(email, '@'), {normalized_address}, NULL) AS address"
        )
        .distinct()
    )
    valid_addresses = id_addresses.where("address IS NOT NULL")
    shared_addresses = valid_addresses.groupBy("address").agg(
        F.expr("min(id) AS b"), F.expr("count(*) AS users")
    )
    shared_addresses = shared_addresses.where(
        f"users BETWEEN 2 AND {max_ids_per_address}"
    ).drop("users")
    edges = lookup_join(
        valid_addresses, shared_addresses, ["address"], "inner"
    ).selectExpr("id AS a", "b")
    components = connected_components(
        id_addresses.selectExpr("id AS node").distinct(), edges
    )
    return components.withColumnRenamed("node", "id")
