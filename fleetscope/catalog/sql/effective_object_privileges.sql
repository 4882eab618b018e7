WITH RECURSIVE grants AS (
    SELECT *, grantee_type AS kind, if(grantee_type = 'P', '', grantee) AS name FROM auth_grants
), identities (hostname, authid, way, kind, name) AS (
    (
        SELECT hostname, grantee, 'U', 'U', grantee FROM grants WHERE kind = 'U'
        UNION
        SELECT hostname, grantee, 'P', 'P', '' FROM grants WHERE kind = 'U'
        UNION
        SELECT hostname, grantee, 'G', 'G', granted_name
        FROM grants WHERE kind = 'U' AND grant_kind = 'GROUP'
    )
    UNION
    SELECT i.hostname, i.authid, i.way, 'R', g.granted_name
    FROM identities i JOIN grants g USING (hostname, kind, name)
    WHERE g.grant_kind = 'ROLE'
)
SELECT
    i.hostname, i.authid, g.granted_name AS privilege, g.object_schema, g.object_name,
    bool_or(i.kind = 'U') AS is_direct,
    bool_or(g.grantable IS NOT DISTINCT FROM 'Y') AS is_grantable
FROM identities i JOIN grants g USING (hostname, kind, name)
WHERE g.grant_kind = 'PRIVILEGE'
GROUP BY ALL
