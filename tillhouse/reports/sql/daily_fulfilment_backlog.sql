SELECT days.date, province,
       count(*) FILTER (paid_at::DATE <= days.date AND (least(shipped_at, delivered_at)::DATE <= days.date) IS NOT TRUE)
           AS awaiting_dispatch,
       count(*) FILTER (shipped_at::DATE <= days.date AND (delivered_at::DATE <= days.date) IS NOT TRUE) AS in_transit,
       count(*) FILTER (delivered_at::DATE = days.date) AS delivered
FROM days JOIN loaded_shipments ON status != 'CANCELLED'
GROUP BY days.date, province
