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
), bindings AS (
    SELECT
        databasename, side, policy, codes,
        rtrim(o.objectschema, ' ') AS objectschema,
        rtrim(o.objectname, ' ') AS spelt,
        if(side = 'DESIRED' AND spelt = 'DATABASE', 'CURRENT SERVER', spelt) AS objectname,
        o.objecttype,
        if(side = 'DESIRED', coalesce(o.subobjecttype, ' '), o.subobjecttype) AS subobjecttype
    FROM (SELECT *, unnest(objects) AS o FROM policies)
), final_settings AS (
    SELECT DISTINCT ON (databasename, policy) *
    FROM policies
    ORDER BY side = 'CURRENT', auditpolicyname, auditpolicyid
)
SELECT DISTINCT
    databasename, policy, objectschema, objectname, objecttype, subobjecttype,
    b.side IS NOT NULL AS attached,
    s.auditstatus, s.contextstatus, s.validatestatus, s.checkingstatus, s.secmaintstatus,
    s.objmaintstatus, s.sysadminstatus, s.executestatus, s.errortype
FROM final_settings s
LEFT JOIN (FROM bindings WHERE side = 'DESIRED') b USING (databasename, policy)
