SELECT
    hostname, grantee AS authid, grantee_type AS authid_type,
    count(DISTINCT granted_name) FILTER (grant_kind = 'AUTHORITY') AS authority_count,
    count(DISTINCT granted_name) FILTER (grant_kind = 'ROLE') AS role_count,
    count(DISTINCT [granted_name, object_schema, object_name]) FILTER (grant_kind = 'PRIVILEGE')
        AS privilege_count
FROM auth_grants
WHERE grant_kind IN ('AUTHORITY', 'ROLE', 'PRIVILEGE')
GROUP BY ALL
