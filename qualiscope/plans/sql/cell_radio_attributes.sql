-- Face, sector and band of every distinct cell name.
SELECT cell, nullif(regexp_extract(cell, '^([^_]+)_N[0-9]{3}([A-Z])_[0-9]', 1), '') AS face, nullif(regexp_extract(cell, '^([^_]+)_N[0-9]{3}([A-Z])_[0-9]', 2), '') AS sector, CASE WHEN regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '' THEN 'Unknown'
            WHEN regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '077' AND regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 2) <> ''
                 AND regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 3) = '1' THEN 'CBand'
            WHEN regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '077' AND regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 2) <> ''
                 AND regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 3) = '2' THEN 'DOD'
            ELSE 'Band ' || CAST(CAST(regexp_extract(cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) AS INTEGER) AS VARCHAR) END AS band
FROM (SELECT DISTINCT cell FROM cell_counters)
