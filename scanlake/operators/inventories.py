"""Bills of materials over time: each repository's latest one, and what changed between them.

Input are raw tool outputs (``path``, ``body``, ``landed_at``). Outputs that hold no JSON
document are passed over, so that a broken scan never hides an older good one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.jsondoc import parse_object, with_salvaged_json
from scanlake.functions.names import file_name, report_repository
from scanlake.operators.ledger import checkout_entries
from scanlake.schemas import SBOM_DOCUMENT
from scanlake.session import written


def inventories(outputs: DataFrame) -> DataFrame:
    """Every usable output: path, repository, landed_at and its packages, written once.

    ``packages`` holds (ecosystem, package_name, installed_version) of each artifact, null
    where the document has no list of artifacts.
    """
    named = outputs.select("path", report_repository("path").alias("repository"), "landed_at", "body")
    usable = with_salvaged_json(named, "body").where("status = 'ok'")
    packages = F.transform(parse_object("json", SBOM_DOCUMENT)["artifacts"], lambda a: F.struct(
        a["type"].alias("ecosystem"), a["name"].alias("package_name"), a["version"].alias("installed_version")))
    return written(usable.select("path", "repository", "landed_at", packages.alias("packages")))


def latest_inventories(known: DataFrame) -> DataFrame:
    """Of each repository the output that landed last, ties by greatest path."""
    last = known.groupBy("repository").agg(F.max(F.struct("landed_at", "path")).alias("last")).select("last.path")
    return known.join(last, "path", "left_semi")


def sbom_changes(outputs: DataFrame) -> DataFrame:
    """Packages added, removed or changed in version between successive outputs of a repository.

    Each package of an output counts as 'after' there and as 'before' in the next output, so
    one grouping compares all neighbours. Missing versions count as ''.
    """
    listed = inventories(outputs).where("packages is not null")
    order = Window.partitionBy("repository").orderBy("landed_at", "path")
    steps = listed.select("path", "repository", F.lag("path").over(order).alias("before"), F.lead("path").over(order).alias("next"))
    own = listed.select("path", F.inline("packages")).where("ecosystem is not null and package_name is not null").fillna("", "installed_version")
    places = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("path")).alias("at"), F.lit(True).alias("now")),
                     F.struct(F.col("next").alias("at"), F.lit(False).alias("now")))
    sides = own.join(steps, "path").select("repository", "ecosystem", "package_name", "installed_version", F.inline(places)).where("at is not null")
    key = [F.col("at").alias("path"), "repository", "ecosystem", "package_name"]
    sets = sides.groupBy(*key).agg(*[F.array_sort(F.collect_set(F.when(F.col("now") == now, F.col("installed_version")))).alias(name)
                                     for name, now in (("versions_before", False), ("versions_after", True))])
    change = F.when(F.size("versions_before") == 0, "added").when(F.size("versions_after") == 0, "removed").otherwise("changed")
    return sets.where("versions_before != versions_after").select(
        "path", "repository", "ecosystem", "package_name", change.alias("change"), "versions_before", "versions_after")


#: Files that declare the dependencies of a project.
MANIFESTS = ("pom.xml", "build.gradle", "build.gradle.kts", "pyproject.toml", "setup.py", "requirements.txt", "Pipfile")


def dependency_blind_spots(checkout_files: DataFrame, outputs: DataFrame) -> DataFrame:
    """For each dependency manifest in a checkout: packages the latest bill of materials took from it.

    None means that the dependency scan is blind there. The latest usable output with a list of
    artifacts counts; without one, ``packages`` and ``sbom_path`` are null. A package belongs to
    every manifest among its locations, which may begin with one '/'.
    """
    entries = checkout_entries(checkout_files.where(~F.col("is_dir") & file_name("rel_path").isin(*MANIFESTS)), "repos")
    manifests = entries.select("repository", F.col("rel_path").alias("manifest")).distinct()
    usable = with_salvaged_json(outputs.select("path", report_repository("path").alias("repository"), "landed_at", "body"), "body")
    artifacts = parse_object("json", SBOM_DOCUMENT)["artifacts"]
    places = F.flatten(F.transform(artifacts, lambda a: F.transform(
        F.coalesce(a["locations"], F.array()), lambda at: F.struct(
            F.regexp_replace(at["path"], "^/", "").alias("manifest"), F.struct(a["type"], a["name"], a["version"]).alias("package")))))
    named = F.array_distinct(F.filter(places, lambda p: file_name(p["manifest"]).isin(*MANIFESTS)))
    listed = written(usable.where("status = 'ok'").where(artifacts.isNotNull()).select("path", "repository", "landed_at", named.alias("places")))
    latest = latest_inventories(listed)
    counts = latest.select("repository", F.inline("places")).groupBy("repository", "manifest").agg(F.count_distinct(F.struct("package")).alias("packages"))
    known = manifests.join(latest.select("repository", F.col("path").alias("sbom_path")), "repository", "left").join(counts, ["repository", "manifest"], "left")
    packages = F.when(F.col("sbom_path").isNotNull(), F.coalesce("packages", F.lit(0)))
    return known.select("repository", "manifest", packages.alias("packages"), "sbom_path")
