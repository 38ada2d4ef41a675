"""Column expressions over metadata maps.

A run's ``metadata`` is ``MAP<STRING,STRING>``: one JSON text per namespace
(``vcs``, ``ci``, ``resources``, ``timing``, ``recovery`` ...).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECOVERY_KEY = "recovery"


def merge_maps(base: Column, override: Column) -> Column:
    """Shallow merge of two maps; ``override`` wins on a shared key.

    One NULL map gives the other, two NULL maps give NULL.  Built from
    ``map_filter`` and ``map_concat`` so no duplicate key ever reaches
    ``map_concat`` (which raises on one).
    """
    kept = F.map_filter(base, lambda k, v: ~F.map_contains_key(override, k))
    return (F.when(base.isNull(), override)
            .when(override.isNull(), base)
            .otherwise(F.map_concat(kept, override)))


def namespace(metadata: Column, key: str) -> Column:
    """The JSON text stored under ``key``; NULL when the map or key is missing."""
    return F.try_element_at(metadata, F.lit(key))


def json_text(metadata: Column, key: str, field: str) -> Column:
    """A top-level JSON field of a namespace as text (NULL when absent)."""
    return F.get_json_object(namespace(metadata, key), f"$.{field}")


def has_key(metadata: Column, key: str) -> Column:
    """True when the map holds ``key``; false for a NULL map."""
    return F.coalesce(F.map_contains_key(metadata, F.lit(key)), F.lit(False))


def is_recovered(metadata: Column) -> Column:
    """True for an outcome written by orphan recovery."""
    return has_key(metadata, RECOVERY_KEY)


def _json_field(metadata: Column, key: str, name: str) -> Column:
    text = F.try_element_at(metadata, F.lit(key))
    return F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")


def json_string(metadata: Column, key: str, name: str) -> Column:
    """A top-level JSON field of a namespace when it is a string; NULL for
    other JSON types, a missing field or key, and a NULL map."""
    v = _json_field(metadata, key, name)
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def json_bool(metadata: Column, key: str, name: str) -> Column:
    """A top-level JSON field of a namespace when it is a boolean, else NULL."""
    v = _json_field(metadata, key, name)
    return F.when(F.schema_of_variant(v) == "BOOLEAN", v.cast("boolean"))


def scrub_url(url: Column) -> Column:
    """Remove credentials embedded in an http(s) URL.

    ``https://user:pw@host/x`` becomes ``https://host/x``: everything between
    the scheme and the first ``@`` goes.  Other forms such as
    ``git@host:org/repo.git`` are returned unchanged.
    """
    is_http = url.startswith("https://") | url.startswith("http://")
    scheme = F.substring_index(url, "://", 1)
    after_at = F.substr(url, F.instr(url, "@") + 1)
    return (F.when(is_http & url.contains("@"), F.concat(scheme, F.lit("://"), after_at))
            .otherwise(url))


# CI providers recognised from captured environment variables, in order of
# precedence: (marker variable, provider name, variable holding the build id).
CI_PROVIDERS = [
    ("GITHUB_ACTIONS", "github", "GITHUB_RUN_ID"),
    ("GITLAB_CI", "gitlab", "CI_JOB_ID"),
    ("JENKINS_URL", "jenkins", "BUILD_NUMBER"),
    ("CIRCLECI", "circleci", "CIRCLE_BUILD_NUM"),
    ("TRAVIS", "travis", "TRAVIS_BUILD_ID"),
]


def ci_provider(env: Column) -> Column:
    """CI provider named by environment variables; the first marker present wins.

    Without a known marker, ``CI`` equal to ``true`` or ``1`` gives ``unknown``.
    """
    expr = None
    for marker, name, _ in CI_PROVIDERS:
        cond = F.map_contains_key(env, F.lit(marker))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    ci = F.try_element_at(env, F.lit("CI"))
    return expr.when(ci.isin("true", "1"), F.lit("unknown"))


def ci_run_ref(env: Column) -> Column:
    """Build reference of the CI provider chosen by :func:`ci_provider`."""
    expr = None
    for marker, _, ref_key in CI_PROVIDERS:
        cond = F.map_contains_key(env, F.lit(marker))
        value = F.try_element_at(env, F.lit(ref_key))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
