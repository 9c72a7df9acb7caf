-- The first four KPI labels that each question's keywords call for.
WITH requests AS (
    SELECT DISTINCT *, coalesce(request_text, '') AS content FROM request_log
), fired AS (
    SELECT request_id, flatten([
        if(regexp_matches(lower(content), 'otif|on-time|on time|perfect order|service'),
            ['otif', 'late_by_warehouse', 'late_by_carrier'], []),
        if(regexp_matches(lower(content), 'freight|carrier|delay|late|logistics|expedite'),
            ['logistics', 'late_by_carrier'], []),
        if(regexp_matches(lower(content), 'inventory|stock|coverage|working capital'), ['inventory_coverage'], []),
        if(regexp_matches(lower(content),
            'revenue|profit|executive|kpi|sales|margin|growth|decline|stake|dollar|impact'),
            ['exec_kpis', 'category_revenue', 'late_revenue'], []),
        if(regexp_matches(lower(content), 'forecast|demand|category'), ['category_revenue'], []),
        if(regexp_matches(lower(content), 'churn|customer|retention|ltv'), ['customer_kpis'], []),
        if(regexp_matches(lower(content), 'fill|in-full|in full'), ['fill_rate'], [])
    ]) AS labels
    FROM requests
    WHERE surface = 'agent'
)
SELECT
    request_id,
    if(
        len(labels) = 0,
        ['exec_kpis', 'otif', 'logistics'],
        [label FOR label, place IN labels IF list_position(labels, label) = place][1:4]
    ) AS kpi_labels,
    len(labels) = 0 AS defaulted
FROM fired
