"""Raw labelled files to one labelled table per kind, with a load audit and a quarantine.

Outputs below ``out_dir``:

* ``<kind>``            the labelled records (Parquet), replaced on every run
* ``audit/gate``        per listed file: width and status
* ``audit/reconciliation``  per listed file: physical, loaded and missing lines
* ``audit/absent``      listed files that weren't found, when reading from file paths
* ``rejected``          every raw line not loaded, with its reason

The job fails, after writing the audit, when no file of the kind is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.session import write_parquet
from botsift.sources import delimited as dl


class NoAcceptedFileError(RuntimeError):
    """Raised when no listed file of a kind passes the file gate."""


def audit(manifest: DataFrame, account_lines: DataFrame, post_lines: DataFrame):
    """(profiles, gate, reconciliation) for every listed file of both kinds."""
    profiles = dl.kind_profiles(account_lines, post_lines)
    return profiles, dl.file_gate(manifest, profiles), dl.load_reconciliation(manifest, profiles)


def write_audit(manifest: DataFrame, account_lines: DataFrame, post_lines: DataFrame,
                out_dir: str) -> dict[str, DataFrame]:
    """Write the per-file audit and quarantine; return them read back, with file profiles."""
    profiles, gate, recon = audit(manifest, account_lines, post_lines)
    profiles = write_parquet(profiles, f"{out_dir}/audit/profiles")
    gate = write_parquet(dl.file_gate(manifest, profiles), f"{out_dir}/audit/gate")
    recon = write_parquet(dl.load_reconciliation(manifest, profiles), f"{out_dir}/audit/reconciliation")
    rejected = dl.rejected_lines(
        manifest, gate, profiles, {"accounts": account_lines, "posts": post_lines}
    )
    rejected = write_parquet(rejected, f"{out_dir}/rejected")
    return {"profiles": profiles, "gate": gate, "reconciliation": recon, "rejected": rejected}


def require_accepted(gate: DataFrame, kind: str) -> None:
    """Fail when no listed file of ``kind`` is accepted (the gate has one row per listed file)."""
    accepted = gate.where((F.col("kind") == kind) & (F.col("status") == "accepted")).limit(1).count()
    if not accepted:
        raise NoAcceptedFileError(f"no {kind} file was accepted; see the audit tables")


def labelled_records(lines: DataFrame, kind: str, profiles: DataFrame, gate: DataFrame) -> DataFrame:
    """Typed, labelled records of the accepted files of ``kind``."""
    kind_profiles = profiles.where(F.col("kind") == kind)
    scanned = dl.scan_delimited(lines, dl.FIELDS[kind], kind_profiles)
    return dl.typed_records(dl.labelled_union(scanned, gate, kind), kind)


def ingest_labelled(manifest: DataFrame, account_lines: DataFrame, post_lines: DataFrame,
                    kind: str, out_dir: str) -> DataFrame:
    """Validate, audit, label and write the records of one kind; return them read back."""
    written = write_audit(manifest, account_lines, post_lines, out_dir)
    require_accepted(written["gate"], kind)
    lines = account_lines if kind == "accounts" else post_lines
    records = labelled_records(lines, kind, written["profiles"], written["gate"])
    return write_parquet(records, f"{out_dir}/{kind}")


def ingest_from_paths(spark: SparkSession, manifest: DataFrame, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Load the listed text files below ``root`` into one labelled table for each kind.

    ``manifest(path, kind, label, source_rank)`` lists the files; others are never read. An absent
    file is reported in the audit, with the status ``no_data``, and the rest still load. The audit is
    written before the job fails for a kind without an accepted file. Returns the written tables
    ``posts`` and ``accounts``, whose ``path`` is the listed one.
    """
    listed = manifest.select("kind", "path").collect()
    lines, absent = {}, []
    for kind in dl.FIELDS:
        lines[kind], missing = dl.lines_from_files(spark, root, [r["path"] for r in listed if r["kind"] == kind])
        absent += [(path, kind) for path in missing]
    write_parquet(spark.createDataFrame(absent, "path string, kind string"), f"{out_dir}/audit/absent")
    written = write_audit(manifest, lines["accounts"], lines["posts"], out_dir)
    for kind in lines:
        require_accepted(written["gate"], kind)
    return {
        kind: write_parquet(labelled_records(rows, kind, written["profiles"], written["gate"]), f"{out_dir}/{kind}")
        for kind, rows in lines.items()
    }
