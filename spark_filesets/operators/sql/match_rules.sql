-- Every saved rule with every object that it selects.
WITH globs AS (
    SELECT rule_id, true AS includes, unnest(include_globs) AS pattern FROM selection_rules
    UNION ALL
    SELECT rule_id, false, unnest(exclude_globs) FROM selection_rules
), patterns AS (
    SELECT rule_id, includes,
           '(?s)' || replace(replace(replace(replace(replace(regexp_escape(pattern),
               '\/', '/'), '\*\*/', '(.{0,}/){0,1}'), '\*\*', '.{0,}'), '\*', '[^/]{0,}'), '\?', '[^/]') AS regex
    FROM globs WHERE pattern IS NOT NULL
), hits AS (
    SELECT DISTINCT rule_id, includes, key FROM patterns JOIN src_manifest ON regexp_full_match(key, regex)
), selected AS (
    SELECT r.rule_id, m.key, m.size
    FROM selection_rules r JOIN src_manifest m
      ON starts_with(m.key, coalesce(r.prefix, ''))
     AND coalesce(m.size >= r.min_size, true) AND coalesce(m.size <= r.max_size, true)
     AND coalesce(m.mtime_ms >= r.since_ms, true) AND coalesce(m.mtime_ms < r.until_ms, true)
    WHERE (r.rule_id NOT IN (SELECT rule_id FROM patterns WHERE includes)
           OR EXISTS (FROM hits h WHERE h.includes AND h.rule_id = r.rule_id AND h.key = m.key))
      AND NOT EXISTS (FROM hits h WHERE NOT h.includes AND h.rule_id = r.rule_id AND h.key = m.key)
)
FROM selected
