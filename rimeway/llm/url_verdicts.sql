WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(ruling, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
listed AS (
    SELECT *, nullif(regexp_extract(host,
        '(?:^|[.@])((?:ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(?:com|net|org))\.?(?::\d*)?$',
        1), '') AS listed_as
    FROM located)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(ruling, if(listed_as IS NULL, 'allow', 'block')) AS verdict, listed_as
FROM listed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
