"""DuckDB SQL stating what several jobs return.

Each ``<job>.sql`` file computes the job's result directly over the raw tables,
registered as views under their table names. Tests run both and compare. The
placeholder ``/*US_STATES*/`` expands to a ``VALUES`` list of postal codes and
canonical state names; ``/*RAW_PROFILE*/``, ``/*CLEANED_ROWS*/``, ``/*STAGED_ROWS*/``,
``/*SYNCED_STORE*/`` and ``/*REPLAYED_STORE*/`` expand to the text of the SQL computing those rows, so the
later steps of the pipeline build on the earlier ones.
"""

from __future__ import annotations

from importlib import resources

from tidemark.functions.states import STATE_NAMES_BY_CODE

PLACEHOLDER = "/*US_STATES*/"


def us_states_values() -> str:
    rows = ", ".join("('{}', '{}')".format(code, name.replace("'", "''")) for code, name in STATE_NAMES_BY_CODE.items())
    return f"(VALUES {rows})"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


INCLUDES = {
    "/*CLEANED_ROWS*/": "clean_customer_accounts",
    "/*STAGED_ROWS*/": "stage_clean_rows",
    "/*SYNCED_STORE*/": "sync_snapshot_into_store",
    "/*REPLAYED_STORE*/": "replay_snapshot_history",
}


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for marker, included in INCLUDES.items():
        if marker in text:
            text = text.replace(marker, load(included))
    return text.replace(PLACEHOLDER, us_states_values())
