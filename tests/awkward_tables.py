"""Synthetic input tables that cover the edge cases their schemas allow.

Each table is skewed: a third of its rows share one directory, digest, key, run or root. The data includes tied
and pre-1970 timestamps, nulls in optional columns, duplicate rows, and names with special characters.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spark_filesets.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from spark_filesets.sources.tables import SCHEMAS

NOW_MS = epoch_ms("2024-07-01")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}
_DIRECTORIES = (
    "logs/logs2/Logs/home/debug/_temporary/archive/a b/a-b/é/x\n/*/～/📁".split("/")
)
_FILE_NAMES = [
    "_SUCCESS",
    "part-00000",
    "part-00001.csv",
    "part-000013",
    "part-00003.gz",
    "part-1",
    "node-01.log",
    "node-0📁.log",
    "a.TXT",
    "A.txt",
    "\u00c9.json",
    "e\u0301.json",
    ".hidden",
    "..twice",
    "end.",
    "x.tmp",
    "x.tmp\n",
    "q[2].txt",
    'it\'s "so"\\.ÄZ',
]
_INVALID_KEYS = [None, "", "/a", "a/", "a//b", "../a", "a/./b", ".."]
_TIMESTAMPS_MS = [
    0,
    -1,
    -40 * DAY_MS,
    NOW_MS,
    NOW_MS + 1,
    NOW_MS - 30 * DAY_MS,
    NOW_MS - 90 * DAY_MS,
    NOW_MS - 365 * DAY_MS,
]


def write_input_tables(output_dir: Path, n: int = 300, seed: int = 7) -> None:
    """Write every input table to ``output_dir``, with about ``n`` rows each."""
    rng = random.Random(seed)
    keys = _generate_keys(rng, n)
    replica_keys = _generate_replica_keys(rng, keys)
    contents = {key: _random_content_and_mtime(rng) for key in keys}
    metadata = {key: _random_metadata(rng, n) for key in keys}
    tables = {
        "src_objects": [(key, *contents[key]) for key in keys],
        "dst_objects": [
            (key, *(contents[src_key] if src_key else _random_content_and_mtime(rng)))
            for key, src_key in replica_keys.items()
        ],
        "src_manifest": [(key, *metadata[key]) for key in keys]
        + _generate_overlapping_directories(rng, n),
        "dst_manifest": [
            (key, *(metadata[src_key] if src_key else _random_metadata(rng, n)))
            for key, src_key in replica_keys.items()
        ],
        "uploads": _with_duplicates(rng, _generate_uploads(rng, keys)),
        "documents": _generate_documents(rng, n),
        "change_requests": _generate_requests(rng, keys),
        "selection_rules": _generate_rules(),
        "listing_lines": list(enumerate(_generate_listing_lines(rng, keys))),
        "listing_history": _with_duplicates(rng, _generate_history(rng, keys)),
        "change_feed": _with_duplicates(rng, _generate_change_feed(rng, keys)),
        "transfer_runs": _generate_runs(rng, n // 4),
        "transfer_log": _with_duplicates(rng, _log(rng, keys, n // 4)),
    }
    sampled_rows = tables["src_manifest"][::2] + tables["dst_manifest"][::3]
    tables["base_manifest"] = list({row[0]: row for row in sampled_rows}.values())
    for name, rows in tables.items():
        schema = pa.schema(
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(",")
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema),
            output_dir / f"{name}.parquet",
            row_group_size=20_000,
        )


def _skewed_choice(rng: random.Random, values) -> object:
    """Return the first value with probability 1/3, otherwise a uniformly random one."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()


def _random_timestamp(rng: random.Random, n: int) -> int:
    """Return a timestamp on or 1 ms after a five-minute boundary, so ties and boundary cases are common."""
    return (
        NOW_MS
        + rng.randrange(-12, min(n // 4, 4000)) * 5 * MINUTE_MS
        + rng.choice([0, 0, 0, 1])
    )


def _generate_keys(rng: random.Random, n: int) -> list[str]:
    keys = [f"inbox/{i}{rng.choice(_FILE_NAMES)}" for i in range(n // 3)] + _FILE_NAMES[
        1:8
    ]
    for i in range(n // 6):
        directory = "/".join([*rng.choices(_DIRECTORIES, k=rng.randint(1, 3)), f"d{i}"])
        keys += [
            f"{directory}/{name}"
            for name in {
                _skewed_choice(rng, _FILE_NAMES): None for _ in range(rng.randint(1, 9))
            }
        ]
    return [
        *keys,
        "deep/" * 33 + "n" * 250,
        "file here",
        "directory here/a",
        "directory here/b/c",
    ]


def _generate_replica_keys(
    rng: random.Random, keys: list[str]
) -> dict[str, str | None]:
    """Map each replica key to the source key it is an exact copy of, or to ``None`` if there is none."""
    replica = {"file here/a": None, "directory here": None}
    for key in keys[:-3]:
        variants = [
            {},
            {key: None},
            {f"old/{key}": key},
            {key + "~": key},
            {key + "~": None},
            *[{key: key}] * 8,
        ]
        replica.update(rng.choice(variants))
    return replica


def _random_content_and_mtime(rng: random.Random) -> tuple[bytes, int]:
    chunks = [
        b"",
        b"ERROR",
        b"\n",
        b"\r\n",
        b"\xff\x00",
        b"x" * 256,
        b"y" * 251,
        b"ERRERROR",
        b"z" * 4096,
    ]
    return b"".join(rng.choices(chunks, k=_skewed_choice(rng, range(1, 9)))), abs(
        rng.choice(_TIMESTAMPS_MS)
    )


def _random_metadata(rng: random.Random, n: int) -> tuple:
    content_id = _skewed_choice(rng, range(n))
    size = [1000, 0, 1, 1023, 1024, 100_000_000, 6 << 30][content_id % 7]
    mtime_ms = _skewed_choice(
        rng,
        [NOW_MS - 200 * DAY_MS, *_TIMESTAMPS_MS, NOW_MS - rng.randrange(900 * DAY_MS)],
    )
    return size, mtime_ms, _maybe_null(rng, _digest(content_id))


def _generate_overlapping_directories(rng: random.Random, n: int) -> list[tuple]:
    """Generate a long chain of directories, each sharing most of its content with its neighbours."""
    names = rng.sample(range(n), n // 10)
    return [
        (f"chain/{name}/{content_id}", 5, NOW_MS, _digest(("chain", content_id)))
        for i, name in enumerate(names)
        for content_id in range(i, i + rng.randint(2, 5))
    ]


def _random_key(rng: random.Random, keys: list[str]) -> str | None:
    key = rng.choice(keys)
    edge_cases = [
        *_INVALID_KEYS,
        key + "/below",
        key.rpartition("/")[0],
        "nul\0" + key,
        f"{key}{'o' * 255}",
    ]
    return _skewed_choice(
        rng, ["busy", rng.choice(edge_cases), key, key, f"new/{key}", f"new/{key}"]
    )


def _generate_uploads(rng: random.Random, keys: list[str]) -> list[tuple]:
    upload_keys = [_random_key(rng, keys) for _ in keys] + [
        "nest",
        "nest/a",
        "nest/a/b",
        "late/a",
        "late",
    ]
    return [
        (
            upload_id,
            key,
            _maybe_null(rng, _random_content_and_mtime(rng)[0]),
            _maybe_null(rng, NOW_MS),
            NOW_MS + rng.randrange(DAY_MS),
        )
        for upload_id, key in enumerate(upload_keys)
    ]


def _generate_documents(rng: random.Random, n: int) -> list[tuple]:
    segments = ["en", "de", "En ", "", ".", "..", "a/b", "nul\0", "é" * 128, None]
    texts = ["Grüße\r\n", "", None]
    return [
        (
            doc_id,
            _skewed_choice(rng, texts),
            _skewed_choice(rng, segments),
            _skewed_choice(rng, segments),
        )
        for doc_id in range(n)
    ]


def _generate_requests(rng: random.Random, keys: list[str]) -> list[tuple]:
    ops = ["copy", "move", "delete"] * 3 + ["Move", None]
    requests = [
        (rng.choice(ops), _random_key(rng, keys), _random_key(rng, keys)) for _ in keys
    ]
    for length, is_cycle in [(1, True), (2, True), (21, True), (len(keys) // 4, False)]:
        chain = [f"hops/{length}/{i}" for i in rng.sample(range(length), length)]
        requests += [
            ("move", key, dst_key)
            for key, dst_key in zip(chain, chain[1:] + chain[:is_cycle])
        ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(_with_duplicates(rng, requests))
    ]


def _generate_rules() -> list[tuple]:
    return [
        (
            -1,
            "rm",
            "logs",
            ["**/debug/**", None],
            [],
            None,
            None,
            None,
            NOW_MS,
            "unused/",
        ),
        (
            2,
            "mv",
            None,
            ["**/node-0?.log", "**.gz"],
            ["a b/**"],
            1,
            1024,
            None,
            None,
            "cold/",
        ),
        (
            3,
            "cp",
            "",
            ["**/q[2].txt", "*", '**/it\'s "so"\\.*'],
            None,
            None,
            None,
            0,
            None,
            None,
        ),
        (4, "", "é/", [None], [None], None, None, None, None, "x/"),
        (5, "keep", "x\n/", None, ["**/*.tmp"], None, None, None, None, None),
        (6, "cp", "inbox/", ["inbox/**/*.json"], None, 5, 4, None, None, "never/"),
        (
            7,
            "cp",
            "inbox/",
            ["inbox/**/?*.json"],
            None,
            None,
            None,
            None,
            None,
            "mail/",
        ),
    ]


def _generate_listing_lines(rng: random.Random, keys: list[str]) -> list[str | None]:
    # The first lines are intentionally malformed.
    valid_line = '{"key": "a", "size": 1, "mtime_ms": 2}'
    lines = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid_line}]",
        valid_line * 2,
        valid_line + "x",
        valid_line[:-1],
        valid_line.replace('"', "'"),
    ]
    numbers = [7, 7, 8, 0, 2**63 - 1, 2**63, -1, 1.0, "5", None, True, [1]]
    for _ in keys:
        record = {
            "key": _skewed_choice(
                rng, [_random_key(rng, keys)] * 8 + [5, {"key": "a"}]
            ),
            "size": _skewed_choice(rng, numbers),
            "mtime_ms": _skewed_choice(rng, numbers),
            "sha256": _skewed_choice(
                rng,
                [
                    None,
                    "AB" * 32,
                    "ab" * 32,
                    "ab" * 31,
                    "g" * 64,
                    "a" * 63 + "\n",
                    "",
                    10**63,
                ],
            ),
            "tags": {"key": "../nested", "size": -1},
        }
        sampled_fields = {
            name: value for name, value in record.items() if rng.random() < 0.95
        }
        lines.append(json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5))
    return lines


def _generate_history(rng: random.Random, keys: list[str]) -> list[tuple]:
    days = [date(2024, 5, 1) + timedelta(offset) for offset in (0, 7, 20, 35, 36, 61)]
    rows = [(days[0], "gone/at once", 1, 1), (days[-1], "new/at last", 1, 1)]
    for key in keys[::5]:
        rows += [
            (day, key, _skewed_choice(rng, [5, 5, 9]), _skewed_choice(rng, [1, 1, 2]))
            for day in days
            if rng.random() < 0.8
        ]
    return rows + [
        (rng.choice(days), keys[0], rng.randrange(999), rng.randrange(3))
        for _ in rows[::2]
    ]


def _generate_change_feed(rng: random.Random, keys: list[str]) -> list[tuple]:
    changed_keys = [*keys[::10], "fresh/a", "fresh/b"]
    ops = ["put", "put", "delete", "tag", "PUT"]
    return [
        (
            event_id,
            _skewed_choice(rng, changed_keys),
            _skewed_choice(rng, ops),
            _random_timestamp(rng, len(keys)),
            _random_timestamp(rng, len(keys)),
            _maybe_null(rng, rng.randrange(99)),
            _maybe_null(rng, _digest(event_id)),
        )
        for event_id in range(len(keys))
    ]


def _generate_runs(rng: random.Random, n: int) -> list[tuple]:
    roots = [
        "s://x/a",
        "s://x/a/",
        "s://x/a2",
        "s://x/a/b//",
        "s://x/a/c",
        "s://x/a/b/d",
        "/",
        "/e",
        None,
    ]
    rows = []
    for run_id in range(n):
        started_ms = _random_timestamp(rng, n * 4)
        ended_ms = _maybe_null(
            rng, started_ms + rng.choice([0, -HOUR_MS, 1, 5 * MINUTE_MS, HOUR_MS])
        )
        run_roots = [*roots, f"s://y/{run_id}"]
        rows.append(
            (
                run_id,
                "mv",
                _skewed_choice(rng, run_roots),
                _skewed_choice(rng, run_roots),
                run_id % 9 == 8,
                started_ms,
                ended_ms,
            )
        )
    return rows


def _log(rng: random.Random, keys: list[str], n_runs: int) -> list[tuple]:
    transfer_keys = keys[::10]
    errors = [
        "Timeout: a: b",
        " timeout ",
        "\tTimeout",
        "ÄRGER",
        ": nameless",
        "",
        None,
        "two\nlines: c",
    ]
    return [
        (
            entry_id,
            _skewed_choice(rng, range(n_runs + 3)),
            _skewed_choice(rng, transfer_keys),
            _maybe_null(rng, _skewed_choice(rng, transfer_keys)),
            rng.choice(["copy", "copy", "move", "move", "delete"]),
            _skewed_choice(
                rng, ["done", "done", "failed", "failed", "skipped", "planned", "Done"]
            ),
            _maybe_null(rng, rng.randrange(99)),
            rng.choice(errors),
            _random_timestamp(rng, len(keys)),
            _maybe_null(rng, rng.choice([0, -5, 1, 5 * MINUTE_MS, HOUR_MS])),
        )
        for entry_id in range(2 * len(keys))
    ]
