-- Comment count, mean score and mean compound per author.
WITH src AS (
  SELECT row_number() OVER () AS rk, * FROM forum_comments
  WHERE body IS NOT NULL AND gildings IS NOT NULL AND subreddit IS NOT NULL AND length(body) >= 16
), punct_lex AS (
  SELECT token FROM sentiment_lexicon WHERE regexp_matches(token, '^[[:punct:]]|[[:punct:]]$')
), split_rows AS (
  SELECT rk, unnest(regexp_split_to_array(body, '[\t\n\x0B\f\r\x{85}\p{Z}]')) AS r,
         generate_subscripts(regexp_split_to_array(body, '[\t\n\x0B\f\r\x{85}\p{Z}]'), 1) AS i
  FROM src
), trimmed AS (
  SELECT rk, i,
    CASE WHEN r IN (SELECT token FROM punct_lex)
           OR translate(r, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (SELECT token FROM punct_lex)
         THEN r ELSE regexp_replace(r, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS t
  FROM split_rows
), kept AS (
  SELECT rk, t, translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS l,
         row_number() OVER (PARTITION BY rk ORDER BY i) AS pos,
         (upper(t) = t AND lower(t) <> t) AS is_up,
         (lower(t) <> upper(t)) AS is_cased
  FROM trimmed WHERE length(t) >= 2
), per_row AS (
  SELECT rk, COUNT(*) AS ntok,
         bool_or(is_up) AND bool_or(is_cased AND NOT is_up) AS cd,
         coalesce(min(CASE WHEN l IN (SELECT token FROM lexicon_modifiers WHERE kind = 'contrast') THEN pos END), 0) AS fb
  FROM kept GROUP BY rk
), lagged AS (
  SELECT k.rk, k.t, k.l, k.pos, k.is_up, pr.cd, pr.fb,
         lag(k.l, 1) OVER w AS p1, lag(k.l, 2) OVER w AS p2, lag(k.l, 3) OVER w AS p3
  FROM kept k JOIN per_row pr USING (rk)
  WINDOW w AS (PARTITION BY k.rk ORDER BY k.pos)
), boosters AS (
  SELECT token, weight::DECIMAL(10,3) AS w FROM lexicon_modifiers WHERE kind IN ('booster', 'dampener')
), negators AS (
  SELECT token, weight::DECIMAL(10,3) AS w FROM lexicon_modifiers WHERE kind = 'negator'
), hits AS (
  SELECT g.rk, g.pos, g.fb,
    x.valence::DECIMAL(4,1) AS v0,
    (g.cd AND g.is_up) AS cap,
    coalesce((SELECT w FROM boosters b WHERE b.token = g.p1), 0) * 1
      + coalesce((SELECT w FROM boosters b WHERE b.token = g.p2), 0) * 0.95
      + coalesce((SELECT w FROM boosters b WHERE b.token = g.p3), 0) * 0.9 AS boost,
    coalesce((SELECT w FROM negators n WHERE n.token = g.p1), 1)
      * coalesce((SELECT w FROM negators n WHERE n.token = g.p2), 1)
      * coalesce((SELECT w FROM negators n WHERE n.token = g.p3), 1) AS neg_mult
  FROM lagged g JOIN sentiment_lexicon x ON x.token = g.l
), hv1 AS (
  SELECT rk, pos, fb, boost, neg_mult,
    v0 + CASE WHEN cap THEN (CASE WHEN v0 < 0 THEN -0.733 ELSE 0.733 END) ELSE 0 END AS v1
  FROM hits
), hv AS (
  SELECT rk,
    (v1 + (CASE WHEN v1 < 0 THEN -1 ELSE 1 END) * boost) * neg_mult
      * CASE WHEN fb = 0 THEN 1.0 WHEN pos < fb THEN 0.5 WHEN pos > fb THEN 1.5 ELSE 1.0 END AS v
  FROM hv1
), sums AS (
  SELECT rk, sum(v) AS s,
    sum(CASE WHEN v > 0 THEN v + 1 ELSE 0 END) AS pm,
    sum(CASE WHEN v < 0 THEN 1 - v ELSE 0 END) AS nm,
    count(CASE WHEN v <> 0 THEN 1 END) AS nz
  FROM hv GROUP BY rk
), emph AS (
  SELECT rk,
    least(length(body) - length(replace(body, '!', '')), 4) * 0.292
    + CASE WHEN length(body) - length(replace(body, '?', '')) <= 1 THEN 0
           WHEN length(body) - length(replace(body, '?', '')) <= 3
             THEN (length(body) - length(replace(body, '?', ''))) * 0.18
           ELSE 0.96 END AS e
  FROM src
), fin AS (
  SELECT src.rk, coalesce(pr.ntok, 0) AS ntok, coalesce(su.s, 0) AS s, coalesce(su.pm, 0) AS pm,
         coalesce(su.nm, 0) AS nm, coalesce(su.nz, 0) AS nz, em.e
  FROM src LEFT JOIN per_row pr USING (rk) LEFT JOIN sums su USING (rk) JOIN emph em USING (rk)
), fin2 AS (
  SELECT rk, ntok,
    (CASE WHEN s > 0 THEN s + e WHEN s < 0 THEN s - e ELSE 0 END)::DOUBLE AS sa,
    CASE WHEN pm > nm THEN pm + e ELSE pm END AS pm2,
    CASE WHEN nm > pm THEN nm + e ELSE nm END AS nm2,
    ntok - nz AS neu_n
  FROM fin
), scores AS (
  SELECT rk,
    CASE WHEN pm2 + nm2 + neu_n > 0 THEN round((nm2::DOUBLE / (pm2 + nm2 + neu_n)::DOUBLE)::VARCHAR::DECIMAL(38,18), 3)::DOUBLE ELSE 0.0 END AS neg,
    CASE WHEN pm2 + nm2 + neu_n > 0 THEN round((neu_n::DOUBLE / (pm2 + nm2 + neu_n)::DOUBLE)::VARCHAR::DECIMAL(38,18), 3)::DOUBLE ELSE 0.0 END AS neu,
    CASE WHEN pm2 + nm2 + neu_n > 0 THEN round((pm2::DOUBLE / (pm2 + nm2 + neu_n)::DOUBLE)::VARCHAR::DECIMAL(38,18), 3)::DOUBLE ELSE 0.0 END AS pos,
    CASE WHEN ntok > 0 THEN round((sa / sqrt(sa * sa + 15))::VARCHAR::DECIMAL(38,18), 4)::DOUBLE ELSE 0.0 END AS compound
  FROM fin2
), scored AS (
  SELECT src.*, scores.neg, scores.neu, scores.pos, scores.compound,
    CASE WHEN scores.compound <= -0.333 THEN -1 WHEN scores.compound < 0.333 THEN 0 ELSE 1 END::INTEGER AS bin
  FROM src JOIN scores USING (rk)
)
SELECT author, COUNT(*)::BIGINT AS n, avg(score::DOUBLE) AS mean_score, avg(compound) AS mean_compound
FROM scored WHERE author IS NOT NULL GROUP BY author
