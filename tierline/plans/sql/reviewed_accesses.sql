SELECT DISTINCT *, lower(split(table_name, '.')[1]) AS layer,
       coalesce(
           list_contains(member_of, 'admins')
           OR list_contains(member_of, 'data_engineers') AND layer IN ('bronze', 'silver', 'gold')
              AND upper(privilege) IN ('USE SCHEMA', 'SELECT', 'MODIFY', 'CREATE TABLE')
           OR list_contains(member_of, 'analysts') AND layer IN ('silver', 'gold')
              AND upper(privilege) IN ('USE SCHEMA', 'SELECT'),
           false) AS allowed
FROM table_accesses
