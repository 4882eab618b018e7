WITH policies AS (
    SELECT
        *,
        replace(upper(auditpolicyname), ' ', '_') AS policy,
        [
            auditstatus, contextstatus, validatestatus, checkingstatus, secmaintstatus,
            objmaintstatus, sysadminstatus, executestatus, errortype
        ] AS codes
    FROM audit_policies
    WHERE side = 'CURRENT' OR (side = 'DESIRED' AND len(objects) > 0)
), settings AS (
    SELECT DISTINCT ON (databasename, side, policy) *
    FROM policies
    ORDER BY auditpolicyname, auditpolicyid
), bindings AS (
    SELECT
        databasename, side, policy, codes,
        rtrim(o.objectschema, ' ') AS objectschema,
        rtrim(o.objectname, ' ') AS spelt,
        if(side = 'DESIRED' AND spelt = 'DATABASE', 'CURRENT SERVER', spelt) AS objectname,
        o.objecttype,
        if(side = 'DESIRED', coalesce(o.subobjecttype, ' '), o.subobjecttype) AS subobjecttype
    FROM (SELECT *, unnest(objects) AS o FROM policies)
), moves AS (
    SELECT 3 AS step, 'detach' AS action, * FROM (
        SELECT databasename, policy, objectschema, objectname, objecttype, subobjecttype
        FROM bindings WHERE side = 'CURRENT'
        EXCEPT
        SELECT databasename, policy, objectschema, objectname, objecttype, subobjecttype
        FROM bindings WHERE side = 'DESIRED'
    )
    UNION ALL
    SELECT 4, 'attach', * FROM (
        SELECT databasename, policy, objectschema, objectname, objecttype, subobjecttype
        FROM bindings WHERE side = 'DESIRED'
        EXCEPT
        SELECT databasename, policy, objectschema, objectname, objecttype, subobjecttype
        FROM bindings WHERE side = 'CURRENT'
    )
)
SELECT
    databasename, step, policy, objectschema, objectname, objecttype, subobjecttype, action,
    CASE
        WHEN objecttype = 'T' THEN 'table ' || objectschema || '.' || objectname
        WHEN objecttype = 'i' AND subobjecttype = 'G' THEN 'group ' || objectname
        WHEN objecttype = 'i' AND subobjecttype = 'R' THEN 'role ' || objectname
        WHEN objecttype = 'i' AND subobjecttype = 'U' THEN 'user ' || objectname
        WHEN objecttype = 'g' THEN objectname
        WHEN objecttype = ' ' THEN 'database'
    END AS target
FROM moves
UNION ALL
SELECT
    databasename, if(c.side IS NULL, 1, 2), policy, NULL, NULL, NULL, NULL,
    if(c.side IS NULL, 'create', 'alter'), NULL
FROM (FROM settings WHERE side = 'DESIRED') d
LEFT JOIN (FROM settings WHERE side = 'CURRENT') c USING (databasename, policy)
WHERE d.codes IS DISTINCT FROM c.codes
