"""DuckDB SQL stating what some queries return, over the dump tables as views.

The views are `dump_versions`, `dump_dependencies` and `dump_projects`. Each entry
is an independent statement of one query's result, used by the tests.
"""

_EXTRACT_RELEASES = """
SELECT platform AS ecosystem, project_name AS package, number AS version,
       published_timestamp AS date
FROM dump_versions WHERE platform IN ('Cargo', 'NPM', 'Packagist', 'Rubygems')
"""

_CONVERT_RELEASES = f"""
WITH r AS ({_EXTRACT_RELEASES}),
d AS (
  SELECT * FROM r
  WHERE date IS NOT NULL
    AND NOT (ecosystem = 'NPM' AND (
         starts_with(package, '@ryancavanaugh/pkg') OR starts_with(package, 'all-packages-')
      OR starts_with(package, 'cool-') OR starts_with(package, 'neat-')
      OR starts_with(package, 'wowdude-') OR starts_with(package, 'npmdoc-')
      OR starts_with(package, 'npmtest-') OR starts_with(package, 'npm-ghost-')
      OR ends_with(package, '-cdn') OR regexp_full_match(package, 'ghost-[0-9]+')))
    AND NOT (ecosystem = 'Packagist' AND contains(package, '/watch-'))
),
p AS (
  SELECT *,
    TRY_CAST(regexp_extract(version, '^[vV]?([0-9]+)\\.([0-9]+)\\.([0-9]+)$', 1) AS BIGINT) AS major,
    TRY_CAST(regexp_extract(version, '^[vV]?([0-9]+)\\.([0-9]+)\\.([0-9]+)$', 2) AS BIGINT) AS minor,
    TRY_CAST(regexp_extract(version, '^[vV]?([0-9]+)\\.([0-9]+)\\.([0-9]+)$', 3) AS BIGINT) AS patch
  FROM d WHERE regexp_full_match(version, '[vV]?[0-9]+\\.[0-9]+\\.[0-9]+')
),
k AS (
  SELECT * FROM p WHERE major IS NOT NULL AND minor IS NOT NULL AND patch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ecosystem, package, major, minor, patch
                             ORDER BY date DESC, version DESC) = 1
),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY ecosystem, package ORDER BY major, minor, patch) AS rank
  FROM k
)
SELECT ecosystem, package, version, major, minor, patch, CAST(rank AS BIGINT) AS rank, date,
       CAST(row_number() OVER (PARTITION BY ecosystem, package ORDER BY date, rank) AS BIGINT) AS rank_date
FROM rk
"""

_RELEASES_1990 = f"SELECT * FROM ({_CONVERT_RELEASES}) WHERE date >= TIMESTAMP '1990-01-01'"

_EXTRACT_DEPENDENCIES = f"""
WITH r AS ({_EXTRACT_RELEASES})
SELECT d.platform AS ecosystem, d.project_name AS source, d.version_number AS version,
       d.dependency_name AS target, d.dependency_requirements AS "constraint"
FROM dump_dependencies d
WHERE d.platform IN ('Cargo', 'NPM', 'Packagist', 'Rubygems')
  AND d.dependency_platform = d.platform
  AND (d.dependency_kind = 'runtime' OR (d.platform = 'Cargo' AND d.dependency_kind = 'normal'))
  AND EXISTS (SELECT 1 FROM r WHERE r.ecosystem = d.platform AND r.package = d.project_name
                                AND r.version = d.version_number)
  AND EXISTS (SELECT 1 FROM r WHERE r.ecosystem = d.platform AND r.package = d.dependency_name)
"""

_EXTRACT_REPOSITORIES = f"""
WITH r AS ({_EXTRACT_RELEASES})
SELECT platform AS ecosystem, name AS package, repository_url AS repository,
       repository_created_timestamp AS date, dependent_repositories_count AS dependent_projects,
       repository_stars_count AS stars, repository_forks_count AS forks,
       repository_watchers_count AS watchers, repository_open_issues_count AS issues,
       repository_contributors_count AS contributors, repository_size AS size
FROM dump_projects p
WHERE platform IN ('Cargo', 'NPM', 'Packagist', 'Rubygems') AND repository_host_type = 'GitHub'
  AND EXISTS (SELECT 1 FROM r WHERE r.ecosystem = p.platform AND r.package = p.name)
"""

_BARRIER = f"""
WITH rel AS ({_RELEASES_1990})
SELECT ecosystem, package,
  arg_min(CASE WHEN major = 0 THEN rank END, CASE WHEN major = 0 THEN rank_date END) AS rank_zero,
  arg_min(CASE WHEN major = 0 THEN date END, CASE WHEN major = 0 THEN rank_date END) AS date_zero,
  arg_min(CASE WHEN major > 0 THEN rank END, CASE WHEN major > 0 THEN rank_date END) AS rank_nonzero,
  arg_min(CASE WHEN major > 0 THEN date END, CASE WHEN major > 0 THEN rank_date END) AS date_nonzero
FROM rel GROUP BY ecosystem, package
"""

_BARRIER_CLASSES = f"""
WITH b AS ({_BARRIER}),
c AS (
  SELECT ecosystem,
    CAST(count(*) FILTER (WHERE date_zero IS NULL) AS BIGINT) AS only_one,
    CAST(count(*) FILTER (WHERE date_zero IS NOT NULL AND date_nonzero IS NULL) AS BIGINT) AS only_zero,
    CAST(count(*) FILTER (WHERE date_zero IS NOT NULL AND date_nonzero IS NOT NULL) AS BIGINT) AS both_kinds
  FROM b GROUP BY ecosystem
)
SELECT *, only_one / (only_one + only_zero + both_kinds) AS only_one_share,
       only_zero / (only_one + only_zero + both_kinds) AS only_zero_share,
       both_kinds / (only_one + only_zero + both_kinds) AS both_share
FROM c
"""

_RELEASE_COUNT_BUCKETS = f"""
WITH rel AS ({_RELEASES_1990}),
p AS (SELECT ecosystem, package, count(*) AS n FROM rel GROUP BY ALL),
b AS (SELECT ecosystem, CASE WHEN n >= 5 THEN '5+' ELSE CAST(n AS VARCHAR) END AS bucket FROM p),
c AS (SELECT ecosystem, bucket, count(*) AS packages FROM b GROUP BY ALL
      UNION ALL SELECT 'all', bucket, count(*) FROM b GROUP BY bucket)
SELECT ecosystem, bucket, CAST(packages AS BIGINT) AS packages,
       packages / sum(packages) OVER (PARTITION BY ecosystem) AS share
FROM c
"""

_LAST = f"""
WITH rel AS ({_RELEASES_1990})
SELECT ecosystem, package, arg_max(major, rank) AS major, arg_max(date, rank) AS date
FROM rel GROUP BY ecosystem, package
"""

_ACTIVITY_OVERALL = f"""
WITH l AS ({_LAST})
SELECT ecosystem,
  CAST(count(*) FILTER (WHERE date < TIMESTAMP '2019-01-01') AS BIGINT) AS inactive,
  CAST(count(*) FILTER (WHERE date >= TIMESTAMP '2019-01-01') AS BIGINT) AS active,
  count(*) FILTER (WHERE date >= TIMESTAMP '2019-01-01') / count(*) AS share
FROM l GROUP BY ecosystem
"""

_ACTIVITY_BY_PHASE = f"""
WITH l AS ({_LAST})
SELECT ecosystem, CASE WHEN major = 0 THEN '0.y.z' ELSE '>=1.0.0' END AS phase,
  CAST(count(*) FILTER (WHERE date < TIMESTAMP '2019-01-01') AS BIGINT) AS inactive,
  CAST(count(*) FILTER (WHERE date >= TIMESTAMP '2019-01-01') AS BIGINT) AS active,
  count(*) FILTER (WHERE date >= TIMESTAMP '2019-01-01') / count(*) AS share
FROM l GROUP BY ALL
"""

_MONTHLY_GROWTH = f"""
WITH rel AS ({_RELEASES_1990}),
r AS (SELECT ecosystem, last_day(date) AS month, count(*) AS releases FROM rel GROUP BY ALL),
f AS (SELECT ecosystem, last_day(arg_min(date, rank)) AS month FROM rel GROUP BY ecosystem, package),
n AS (SELECT ecosystem, month, count(*) AS new_packages FROM f GROUP BY ALL),
b AS (SELECT ecosystem, min(month) AS lo, max(month) AS hi FROM r GROUP BY ALL),
cal AS (SELECT ecosystem, last_day(CAST(s AS DATE)) AS month
        FROM b, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) t(s))
SELECT cal.ecosystem, cal.month, CAST(coalesce(n.new_packages, 0) AS BIGINT) AS new_packages,
       CAST(coalesce(r.releases, 0) AS BIGINT) AS releases
FROM cal LEFT JOIN r USING (ecosystem, month) LEFT JOIN n USING (ecosystem, month)
"""

_VERSION_DELTAS = f"""
WITH rel AS ({_CONVERT_RELEASES})
SELECT ecosystem, package, rank, version,
  major - lag(major) OVER w AS d_major, minor - lag(minor) OVER w AS d_minor,
  patch - lag(patch) OVER w AS d_patch,
  CASE WHEN rank = 1 THEN 'initial' WHEN major - lag(major) OVER w <> 0 THEN 'major'
       WHEN minor - lag(minor) OVER w <> 0 THEN 'minor' ELSE 'patch' END AS release_type
FROM rel WINDOW w AS (PARTITION BY ecosystem, package ORDER BY rank)
"""


def _summary(source: str, by: str) -> str:
    """Count, mean, sample deviation, min, interpolated quartiles and max of `v`."""
    return f"""
SELECT {by}, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM ({source}) GROUP BY {by}
"""


_RELEASE_RECENCY = _summary(f"""
WITH rel AS ({_RELEASES_1990})
SELECT ecosystem, (epoch_us(TIMESTAMP '2020-01-12') - epoch_us(arg_max(date, rank))) / 86400000000.0 AS v
FROM rel GROUP BY ecosystem, package
""", "ecosystem")

_PHASE_AGE_SUMMARY = _summary(f"""
WITH rel AS ({_RELEASES_1990}),
a AS (SELECT ecosystem, CASE WHEN major = 0 THEN '0.y.z' ELSE '>=1.0.0' END AS phase,
             (epoch_us(arg_max(date, rank)) - epoch_us(arg_min(date, rank))) / 2592000000000.0 AS v
      FROM rel GROUP BY ecosystem, package, 2)
SELECT * FROM a WHERE v > 0
""", "ecosystem, phase")

_CREATED_ZERO_SINCE = f"""
WITH rel AS ({_RELEASES_1990}),
c AS (SELECT ecosystem, arg_min(date, rank) AS d, arg_min(major, rank) AS major
      FROM rel GROUP BY ecosystem, package)
SELECT ecosystem, CAST(count(*) FILTER (WHERE d >= TIMESTAMP '2019-01-01') AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE d >= TIMESTAMP '2019-01-01' AND major = 0) AS BIGINT) AS zero,
       CASE WHEN count(*) FILTER (WHERE d >= TIMESTAMP '2019-01-01') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE d >= TIMESTAMP '2019-01-01' AND major = 0)
                 / count(*) FILTER (WHERE d >= TIMESTAMP '2019-01-01') END AS share
FROM c GROUP BY ecosystem
"""

_PHASE_MIX = f"""
WITH rel AS ({_RELEASES_1990}),
p AS (SELECT ecosystem, count(*) FILTER (WHERE major = 0) AS pre,
             count(*) FILTER (WHERE major > 0) AS post FROM rel GROUP BY ecosystem, package),
q AS (SELECT *, pre + post AS n, CASE WHEN pre + post = 1 THEN '1' ELSE '2+' END AS size_class FROM p)
SELECT ecosystem, size_class,
       count(*) FILTER (WHERE post = 0) / count(*) AS only_zero_share,
       count(*) FILTER (WHERE pre = 0) / count(*) AS only_one_share,
       count(*) FILTER (WHERE pre > 0 AND post > 0) / count(*) AS both_share,
       sum(pre) / sum(n) AS zero_release_share, sum(post) / sum(n) AS one_release_share
FROM q GROUP BY ecosystem, size_class
"""

_KEPT_EDGES = f"""
WITH e AS ({_EXTRACT_DEPENDENCIES}), rel AS ({_CONVERT_RELEASES})
SELECT e.*, r.rank FROM e JOIN rel r
  ON r.ecosystem = e.ecosystem AND r.package = e.source AND r.version = e.version
WHERE e.target IS NOT NULL AND e."constraint" IS NOT NULL AND e."constraint" <> ''
  AND EXISTS (SELECT 1 FROM rel r2 WHERE r2.ecosystem = e.ecosystem AND r2.package = e.target)
"""

_CONVERT_REPOSITORIES = f"""
WITH x AS ({_EXTRACT_REPOSITORIES}), rel AS ({_CONVERT_RELEASES})
SELECT * FROM x
WHERE COLUMNS(*) IS NOT NULL
  AND EXISTS (SELECT 1 FROM rel WHERE rel.ecosystem = x.ecosystem AND rel.package = x.package)
"""

_BUCKETS = f"""
SELECT ecosystem, package, CASE WHEN max(rank) >= 5 THEN '5+' ELSE CAST(max(rank) AS VARCHAR) END AS bucket
FROM ({_RELEASES_1990}) GROUP BY ecosystem, package
"""

_REQUIRED_SHARE_BY_BUCKET = f"""
WITH b AS ({_BUCKETS}), t AS (SELECT DISTINCT ecosystem, target AS package FROM ({_KEPT_EDGES}))
SELECT b.ecosystem, bucket, CAST(count(*) AS BIGINT) AS packages,
       CAST(count(t.package) AS BIGINT) AS required, count(t.package) / count(*) AS share
FROM b LEFT JOIN t USING (ecosystem, package) GROUP BY b.ecosystem, bucket
"""

_REQUIRED_BUCKET_MIX = f"""
WITH b AS ({_BUCKETS}), t AS (SELECT DISTINCT ecosystem, target AS package FROM ({_KEPT_EDGES})),
c AS (SELECT ecosystem, bucket, count(*) AS targets FROM t JOIN b USING (ecosystem, package) GROUP BY ALL)
SELECT ecosystem, bucket, CAST(targets AS BIGINT) AS targets,
       targets / sum(targets) OVER (PARTITION BY ecosystem) AS share
FROM c
"""

_DATASET_OVERVIEW = f"""
WITH eco AS (SELECT unnest(['Cargo', 'NPM', 'Packagist', 'Rubygems']) AS ecosystem),
r AS (SELECT ecosystem, count(DISTINCT package) AS packages, count(*) AS releases,
             min(date) AS first_date FROM ({_RELEASES_1990}) GROUP BY ALL),
d AS (SELECT ecosystem, count(*) AS dependencies FROM ({_KEPT_EDGES}) GROUP BY ALL),
p AS (SELECT ecosystem, count(*) AS repositories FROM ({_CONVERT_REPOSITORIES}) GROUP BY ALL),
per AS (
  SELECT eco.ecosystem, CAST(coalesce(packages, 0) AS BIGINT) AS packages,
         CAST(coalesce(releases, 0) AS BIGINT) AS releases,
         CAST(coalesce(dependencies, 0) AS BIGINT) AS dependencies,
         CAST(coalesce(repositories, 0) AS BIGINT) AS repositories, first_date
  FROM eco LEFT JOIN r USING (ecosystem) LEFT JOIN d USING (ecosystem) LEFT JOIN p USING (ecosystem)
)
SELECT * FROM per
UNION ALL
SELECT 'total', CAST(sum(packages) AS BIGINT), CAST(sum(releases) AS BIGINT),
       CAST(sum(dependencies) AS BIGINT), NULL, NULL FROM per
"""

ORACLE_SQL: dict[str, str] = {
    "required_share_by_bucket": _REQUIRED_SHARE_BY_BUCKET,
    "required_bucket_mix": _REQUIRED_BUCKET_MIX,
    "dataset_overview": _DATASET_OVERVIEW,
    "release_recency": _RELEASE_RECENCY,
    "phase_age_summary": _PHASE_AGE_SUMMARY,
    "created_zero_since": _CREATED_ZERO_SINCE,
    "phase_mix": _PHASE_MIX,
    "barrier": _BARRIER,
    "barrier_classes": _BARRIER_CLASSES,
    "release_count_buckets": _RELEASE_COUNT_BUCKETS,
    "activity_overall": _ACTIVITY_OVERALL,
    "activity_by_phase": _ACTIVITY_BY_PHASE,
    "monthly_growth": _MONTHLY_GROWTH,
    "version_deltas": _VERSION_DELTAS,
}
