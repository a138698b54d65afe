"""DuckDB SQL reference queries for three of the `plans`, written without archives or indexes."""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 0)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    FROM links UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS lowest FROM reached GROUP BY doc_id) USING (doc_id)"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
described AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]), '')
        AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM described"""

URL_VERDICTS = r"""
WITH split AS (
    SELECT page_id, regexp_extract(
        coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
    FROM pages),
parts AS (
    SELECT page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path, host || part.path || part.query AS address
    FROM split),
sites(site, prefix, decision) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
host_words(word) AS (SELECT unnest([
    'bet', 'bets', 'betting', 'casino', 'casinos', 'gambling', 'jackpot', 'poker', 'roulette',
    'sportsbook', 'adult-cams', 'adult-dating', 'adult-video', 'adult-x', 'escorts', 'hentai',
    'porn', 'porno', 'xxx', 'cialis', 'levitra', 'no-prescription', 'online-pharmacy', 'pills',
    'viagra', 'ads', 'adserver', 'adservice', 'adverts', 'doubleclick', 'popunder', 'adtrack',
    'clicktrack', 'tracker', 'tracking', 'link-farm', 'linkfarm', 'spam'])),
patterns(written, expression) AS (
    SELECT word, '^([^/?]*[^a-z0-9/?])?' || word || '([^a-z0-9]|$)' FROM host_words
    UNION ALL VALUES
    ('/wp-admin/', '/wp-admin/'), ('/login^', '/login([^\w.%-]|$)'),
    ('/checkout^', '/checkout([^\w.%-]|$)'), ('/search?*=', '/search\?.*='),
    ('.exe|', '\.exe$'), ('.zip|', '\.zip$'),
    ('^sessionid=', '[^\w.%-]sessionid='), ('||ads.', '^([^/?]*\.)?ads\.')),
matched AS (
    SELECT *,
        (SELECT arg_max({'rule': site || prefix, 'verdict': decision}, length(site || prefix))
            FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix))
            AS best,
        (SELECT first(written ORDER BY length(written) DESC, written DESC)
            FROM patterns WHERE regexp_matches(address, expression, 'is')) AS blocking
    FROM parts)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, CASE WHEN blocking IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    CASE WHEN best.rule IS NULL THEN blocking END AS pattern
FROM matched"""
