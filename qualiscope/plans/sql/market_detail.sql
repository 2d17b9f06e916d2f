-- Each market's daily metric values, impacts and day total; a day without any value totals 0.
WITH curved AS (
    SELECT day, market, metric, value,
           CASE metric
               WHEN 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value))
               WHEN 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value))
               WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value))
               WHEN 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value))
               WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value))
               WHEN 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value)
               ELSE 0.0
           END AS points
    FROM scorecard
),
scored AS (
    SELECT day, market, metric, value,
           CASE WHEN value IS NULL THEN NULL WHEN isfinite(points) THEN points ELSE 0.0 END AS impact
    FROM curved
),
cells AS (
    -- The impact that belongs to the greatest value; equal values have equal impacts.
    SELECT market, day, metric, max(value) AS value, arg_max(impact, value) AS impact, sum(impact) AS total
    FROM scored
    GROUP BY ALL
)
SELECT market, day, metric, value, impact,
       CASE metric
           WHEN 'ALLRAT_DACC_25' THEN 'Data Accessibility'
           WHEN 'ALLRAT_DDR_25' THEN 'Data Drop Rate'
           WHEN 'ALLRAT_DL_TPUT_25' THEN 'DL Throughput'
           WHEN 'ALLRAT_UL_TPUT_25' THEN 'UL Throughput'
           WHEN 'LTE_IQI_NS_ESO_25' THEN 'NS/ESO'
           WHEN 'LTE_IQI_QUALITY_25' THEN 'Quality'
           WHEN 'VOICE_CDR_RET_25' THEN 'Voice CDR Retention'
           WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 'VoLTE CDR Accessibility'
           WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 'VoLTE RAN Accessibility'
           WHEN 'LTE_PS_DVOL_25' THEN 'LTE Data Volume'
           WHEN 'NR_DATAVOL_F1U_25' THEN 'NR Data Volume'
           ELSE metric
       END AS label,
       coalesce(sum(total) OVER (PARTITION BY market, day), 0.0) AS day_total_impact
FROM cells
