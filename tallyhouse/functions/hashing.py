"""SQL expressions for the payloads and hashes used in change detection."""

from collections.abc import Iterable


def json_payload(columns: Iterable[str]) -> str:
    """Return SQL that serializes the columns to a JSON object in order, with explicit nulls and microsecond timestamps."""
    options = r"map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"to_json(struct({', '.join(columns)}), {options})"


def sha256(text: str) -> str:
    """Return SQL for the SHA-256 digest of the text's UTF-8 bytes, in lowercase hex."""
    return f"sha2({text}, 256)"


def change_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit row hash used to detect changes.

    A row is only compared with its own previous hash, so a change is missed with probability 2^-64 regardless of
    table size. ``xxhash64`` skips nulls, so each value is preceded by its null flag.
    """
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
