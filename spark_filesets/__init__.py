"""List, compare, copy, move, delete and sync large file collections with Spark."""

from spark_filesets.errors import (
    FilesetError,
    RemovalRefusedError,
    RootError,
    UnsafeChangeError,
)
from spark_filesets.operators.commit import put_atomically, resume_put
from spark_filesets.operators.content import checksum, get
from spark_filesets.operators.distant_sync import answer_source, sync_distant
from spark_filesets.operators.part_digests import etags, tree_hash
from spark_filesets.operators.patches import Patches, sync_by_patches
from spark_filesets.operators.ranges import checksum_multipart
from spark_filesets.operators.selection import match
from spark_filesets.operators.sync import apply_plan, sync
from spark_filesets.operators.throttle import Budget, cp_throttled
from spark_filesets.operators.transfer import cp, mv, put, resume_mv, rm, sweep
from spark_filesets.plans.sync import plan_totals, sync_plan
from spark_filesets.reports.browse import ls_level
from spark_filesets.session import build_session
from spark_filesets.sources.listing import ls
from spark_filesets.sources.snapshots import load_table, save_table
from spark_filesets.sources.stores import open_store, staging_root
from spark_filesets.sources.tree import open_tree

__all__ = [
    "Budget",
    "FilesetError",
    "Patches",
    "RemovalRefusedError",
    "RootError",
    "UnsafeChangeError",
    "answer_source",
    "apply_plan",
    "build_session",
    "checksum",
    "checksum_multipart",
    "cp",
    "cp_throttled",
    "etags",
    "get",
    "load_table",
    "ls",
    "ls_level",
    "match",
    "mv",
    "open_store",
    "open_tree",
    "plan_totals",
    "put",
    "put_atomically",
    "resume_mv",
    "resume_put",
    "rm",
    "save_table",
    "staging_root",
    "sweep",
    "sync",
    "sync_by_patches",
    "sync_distant",
    "sync_plan",
    "tree_hash",
]
