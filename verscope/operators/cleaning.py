"""Extract stage: restrict the dump to the studied registries and known packages.

Every step is a projection, a filter or a semi join, so Catalyst pushes the
platform filter into the Parquet scan and the semi joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verscope.session import settled
from verscope.sources.dump import ECOSYSTEMS

# Dependency kinds that count as runtime dependencies, per registry.
RUNTIME_KINDS = {
    "Cargo": ["normal", "runtime"],
    "NPM": ["runtime"],
    "Packagist": ["runtime"],
    "Rubygems": ["runtime"],
}

# So many names are sent to every task at most: some 50 MB.
FEW = 500_000

# Spam package rules: NPM name prefixes, suffixes and a full-name
# pattern, and a Packagist name fragment. Matching is case-sensitive.
NPM_SPAM_PREFIXES = ["@ryancavanaugh/pkg", "all-packages-", "cool-", "neat-", "wowdude-",
                     "npmdoc-", "npmtest-", "npm-ghost-"]
NPM_SPAM_SUFFIXES = ["-cdn"]
NPM_SPAM_PATTERN = r"^ghost-[0-9]+$"
PACKAGIST_SPAM_FRAGMENTS = ["/watch-"]


def extract_releases(versions: DataFrame) -> DataFrame:
    """Version records of the four registries, renamed; nothing else is touched."""
    return (versions
            .filter(F.col("platform").isin(ECOSYSTEMS))
            .select(F.col("platform").alias("ecosystem"),
                    F.col("project_name").alias("package"),
                    F.col("number").alias("version"),
                    F.col("published_timestamp").alias("date")))


def kind_filter() -> F.Column:
    """True for dependency kinds kept as runtime dependencies of their registry."""
    cond = F.lit(False)
    for eco, kinds in RUNTIME_KINDS.items():
        cond = cond | ((F.col("ecosystem") == eco) & F.col("kind").isin(kinds))
    return cond


def loaded_dependencies(dependencies: DataFrame) -> DataFrame:
    """Declarations of the four registries whose target lives in the same registry."""
    return (dependencies
            .filter(F.col("platform").isin(ECOSYSTEMS)
                    & (F.col("dependency_platform") == F.col("platform")))
            .select(F.col("platform").alias("ecosystem"),
                    F.col("project_name").alias("source"),
                    F.col("version_number").alias("version"),
                    F.col("dependency_name").alias("target"),
                    F.col("dependency_kind").alias("kind"),
                    F.col("dependency_requirements").alias("constraint")))


def extract_dependencies(dependencies: DataFrame, releases: DataFrame) -> DataFrame:
    """Runtime declarations whose source release and target package are known.

    Both lookups are semi joins against distinct keys, so a release recorded twice
    never duplicates an edge, while verbatim repeated declarations stay repeated. The keys
    are hashed, so that no task sorts the declarations, of which popular targets have many.
    """
    known_releases = releases.select(F.col("ecosystem"), F.col("package").alias("source"),
                                     "version").distinct().hint("shuffle_hash")
    known_targets = releases.select("ecosystem", F.col("package").alias("target")).distinct().hint("shuffle_hash")
    return (loaded_dependencies(dependencies)
            .filter(kind_filter())
            .join(known_releases, ["ecosystem", "source", "version"], "left_semi")
            .join(known_targets, ["ecosystem", "target"], "left_semi")
            .select("ecosystem", "source", "version", "target", "constraint"))


def extract_dependencies_in_place(dependencies: DataFrame, releases: DataFrame) -> DataFrame:
    """As `extract_dependencies`, but declarations are not shuffled unless many of them name something unknown.

    Each source release and target that occurs is looked up once. Those that are not found are few in a
    sound dump, so every task gets them all and leaves out the declarations that name them.
    """
    edges = loaded_dependencies(dependencies).filter(kind_filter()).dropna(subset=["source", "version", "target"])
    name = lambda package, version, target: F.struct("ecosystem", F.col(package).alias("package"), version.alias("version"), F.lit(target).alias("is_target"))
    names = lambda rows, source, target: rows.select(F.inline(F.array(name(source, F.col("version"), False), name(target, F.lit(""), True)))).distinct()
    key = ["ecosystem", "package", "version", "is_target"]
    unknown = settled(names(edges, "source", "target").join(names(releases, "package", "package"), key, "left_anti"))
    if unknown.count() > FEW:
        return extract_dependencies(dependencies, releases)
    sources = unknown.where("not is_target").select("ecosystem", F.col("package").alias("source"), "version")
    targets = unknown.where("is_target").select("ecosystem", F.col("package").alias("target"))
    return (edges.join(F.broadcast(sources), ["ecosystem", "source", "version"], "left_anti")
            .join(F.broadcast(targets), ["ecosystem", "target"], "left_anti")
            .select("ecosystem", "source", "version", "target", "constraint"))


def loaded_repositories(projects: DataFrame) -> DataFrame:
    """GitHub-hosted project records of the four registries, renamed."""
    return (projects
            .filter(F.col("platform").isin(ECOSYSTEMS)
                    & (F.col("repository_host_type") == "GitHub"))
            .select(F.col("platform").alias("ecosystem"),
                    F.col("name").alias("package"),
                    F.col("repository_url").alias("repository"),
                    F.col("repository_created_timestamp").alias("date"),
                    F.col("dependent_repositories_count").alias("dependent_projects"),
                    F.col("repository_stars_count").alias("stars"),
                    F.col("repository_forks_count").alias("forks"),
                    F.col("repository_watchers_count").alias("watchers"),
                    F.col("repository_open_issues_count").alias("issues"),
                    F.col("repository_contributors_count").alias("contributors"),
                    F.col("repository_size").alias("size")))


def extract_repositories(projects: DataFrame, releases: DataFrame) -> DataFrame:
    """GitHub repositories of packages that have version records."""
    known = releases.select("ecosystem", "package").distinct()
    return loaded_repositories(projects).join(known, ["ecosystem", "package"], "left_semi")


def is_spam(package: F.Column, ecosystem: F.Column) -> F.Column:
    """True for package names matched by the spam rules of their registry."""
    npm = F.lit(False)
    for prefix in NPM_SPAM_PREFIXES:
        npm = npm | package.startswith(prefix)
    for suffix in NPM_SPAM_SUFFIXES:
        npm = npm | package.endswith(suffix)
    npm = npm | package.rlike(NPM_SPAM_PATTERN)
    packagist = F.lit(False)
    for fragment in PACKAGIST_SPAM_FRAGMENTS:
        packagist = packagist | package.contains(fragment)
    return (F.when(ecosystem == "NPM", npm)
            .when(ecosystem == "Packagist", packagist)
            .otherwise(F.lit(False)))


def drop_spam(releases: DataFrame) -> DataFrame:
    """Releases of packages that the spam rules do not match."""
    return releases.filter(~is_spam(F.col("package"), F.col("ecosystem")))
