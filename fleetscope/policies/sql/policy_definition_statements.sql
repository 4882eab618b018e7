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
), worded AS (
    SELECT
        databasename, policy,
        if(c.side IS NULL, 'create', 'alter') AS action,
        [
            MAP {'B': 'BOTH', 'S': 'SUCCESS', 'F': 'FAILURE', 'N': 'NONE'}[code]
            FOR code IN d.codes
        ] AS w,
        MAP {'N': 'NORMAL', 'A': 'AUDIT'}[d.errortype] AS error_word
    FROM (FROM settings WHERE side = 'DESIRED') d
    LEFT JOIN (FROM settings WHERE side = 'CURRENT') c USING (databasename, policy)
    WHERE d.codes IS DISTINCT FROM c.codes
)
SELECT
    databasename, policy, action,
    printf(
        '%s audit policy "%s" categories audit status %s, context status %s, validate status %s, '
        || 'checking status %s, secmaint status %s, objmaint status %s, sysadmin status %s, '
        || 'execute status %s error type %s;',
        action, policy, w[1], w[2], w[3], w[4], w[5], w[6], w[7], w[8], error_word
    ) AS statement_text,
    printf(
        'comment on audit policy "%s" is ''made automatically, manual changes will be undone'';',
        policy
    ) AS comment_text
FROM worded
