"""Pipeline settings, defined in code or loaded from a TOML file."""

import dataclasses
import pkgutil
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass

from namesake.models.embedders import DEFAULT_EMBEDDER, Embedder
from namesake.operators.judges import DEFAULT_JUDGE, Judge
from namesake.operators.neighbours import DEFAULT_K
from namesake.operators.verdicts import LISTWISE, PAIRWISE

DEFAULT_MASTER_TABLE = "namesake.master"

_REQUIRED = (
    "master_path",
    "incoming_path",
    "work_dir",
    "master_table",
    "index_name",
    "key",
    "text",
)
_CHOICES = {"input_format": ("csv", "typed_csv", "lines"), "mode": (LISTWISE, PAIRWISE)}
_PLUG_INS = ("embedder", "judge")


class SettingsError(ValueError):
    """A setting is missing, unknown or out of range."""


def require(**settings: object) -> None:
    """Raise a `SettingsError` listing any settings that are `None` or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise SettingsError(f"Missing settings: {', '.join(missing)}.")


@dataclass(frozen=True)
class Settings:
    """Pipeline settings, validated on construction so that a misconfigured run fails fast.

    master_path, incoming_path: the two inputs, each a file, directory or glob pattern.
    work_dir: the shared directory for the table, index, results and quarantined rows.
    master_table: the catalog name of the master table.
    index_name: the index's subdirectory in `work_dir`.
    key, text: the names of the master table's generated columns.
    attributes: the required columns of a master file; defaults to those of the first file.
    input_format: `csv` for text files of any schema with one record per line; `typed_csv` for files
        sharing one schema with typed columns and quoted line breaks (requires `attributes`; files
        may supply their own `key`); or `lines` for Parquet tables of numbered lines.
    use_index: if false, no table or index is stored and an exact search runs on the master files.
    approximate: whether the index is partitioned into cells for approximate search.
    n_probe: the number of cells searched per record.
    """

    master_path: str = ""
    incoming_path: str = ""
    work_dir: str = ""
    master_table: str = DEFAULT_MASTER_TABLE
    index_name: str = "master_index"
    key: str = "id"
    text: str = "content"
    attributes: Sequence[str] | None = None
    input_format: str = "csv"
    embedder: Embedder = DEFAULT_EMBEDDER
    judge: Judge = DEFAULT_JUDGE
    mode: str = LISTWISE
    k: int = DEFAULT_K
    use_index: bool = True
    approximate: bool = True
    n_probe: int | None = None

    def __post_init__(self):
        require(**{name: getattr(self, name) for name in (*_REQUIRED, *_PLUG_INS)})
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise SettingsError(f"{name} must be one of {', '.join(choices)}.")
        if self.input_format == "typed_csv":
            require(attributes=self.attributes or None)
        if self.k < 1 or (self.n_probe is not None and self.n_probe < 1):
            raise SettingsError("k and n_probe must be at least 1.")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a local TOML file. Specify `embedder` and `judge` as `module:name`."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        if unknown := values.keys() - {field.name for field in dataclasses.fields(cls)}:
            raise SettingsError(f"Unknown settings: {', '.join(sorted(unknown))}.")
        for name in values.keys() & _PLUG_INS:
            values[name] = pkgutil.resolve_name(values[name])
        return cls(**values)
