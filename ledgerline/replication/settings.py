"""Configuration for replication jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from ledgerline.functions.arguments import split_list

LOAD_MODES = ("incr", "full", "hist")
WATERMARK_TYPES = ("timestamp", "primary_key")


@dataclass(frozen=True)
class ReplicationSettings:
    """Replication settings for one target table.

    Attributes:
        mode: ``incr`` applies changes since the watermark, ``full`` overwrites the table, and ``hist`` backfills
            one key range.
        mark_kind: the watermark type. ``timestamp`` extracts rows where any watermark column is at or after the
            watermark; ``primary_key`` extracts rows where the single watermark column is strictly greater than it.
        large: validate only the extracted rows, because counting both tables would cost more than the load.
        exact_match: require equal row counts. Otherwise the target may have more, e.g. if it retains deleted rows.
        skip_unchanged: skip the load if the extract contains the same rows as the previous one.
    """

    target: str
    key_columns: tuple[str, ...] = ("id",)
    mark_columns: tuple[str, ...] = ()
    denied_columns: tuple[str, ...] = ()
    mode: str = "incr"
    mark_kind: str = "timestamp"
    large: bool = False
    exact_match: bool = True
    skip_unchanged: bool = False
    stage_name: str | None = None

    def __post_init__(self):
        if self.mode not in LOAD_MODES:
            raise ValueError(f"the mode must be one of {LOAD_MODES}, not {self.mode!r}")
        if self.mark_kind not in WATERMARK_TYPES:
            raise ValueError(
                f"the kind of mark must be one of {WATERMARK_TYPES}, not {self.mark_kind!r}"
            )
        if self.mark_kind == "primary_key" and len(self.mark_columns) > 1:
            raise ValueError("a key mark has only one column")
        if self.mode != "full" and not self.key_columns:
            raise ValueError("only a full load can do without key columns")

    @property
    def stage(self) -> str:
        return self.stage_name or f"stage_{self.target}"

    @classmethod
    def from_arguments(cls, arguments: Mapping[str, str]) -> "ReplicationSettings":
        """Build the settings from a job's parsed arguments."""
        return cls(
            target=arguments.get("target_object") or arguments["source_object"],
            key_columns=split_list(arguments.get("key_col", "id")),
            mark_columns=split_list(arguments.get("timestamp_col", "")),
            denied_columns=split_list(arguments.get("blacklist_cols", "")),
            mode=arguments.get("etl_mode", "incr"),
            mark_kind=arguments.get("cdc_type", "timestamp"),
            large=arguments.get("table_size") == "large",
            exact_match=arguments.get("exact_match") != "0",
            skip_unchanged=arguments.get("optimize_level") == "1",
            stage_name=arguments.get("stage_object"),
        )
