-- Each request once, with the valid grades among its cells.
SELECT *, coalesce([try_cast(cell AS DOUBLE) FOR cell IN grades
                    IF regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND try_cast(cell AS DOUBLE) BETWEEN 0 AND 100], []) AS valid
FROM (SELECT DISTINCT * FROM school_changes)
