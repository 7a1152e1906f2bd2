-- Opted-in French users per client status and recency band, with those active in the last 12 months.
WITH segments AS (
WITH points AS (
    SELECT DISTINCT country || '-' || code AS location_code, type AS pickup_type
    FROM pickup_locations WHERE type IN ('PUDO', 'LOCKER')
),
users AS (
    SELECT * FROM web_users
    WHERE is_email_optin
      AND (billing_address.country_code = 'FR'
           OR (billing_address.country_code IS NULL AND upper(language) LIKE '%FR%'))
),
joined AS (
    SELECT u.id, p.id AS parcel_id, p.creation_date, cp.pickup_type AS drop_type, dp.pickup_type AS sent_type
    FROM users u
    JOIN parcel_events p ON upper(trim(u.email, ' ')) = upper(trim(p.recipient_email, ' '))
    LEFT JOIN points cp ON cp.location_code = p.pickup_point_code
    LEFT JOIN points dp ON dp.location_code = p.delivery_point_code
    WHERE (p.status = 'Shipped' AND p.creation_date >= TIMESTAMP '2021-10-31 00:00:00')
       OR (p.event_type = 'Delivered' AND p.event_date >= TIMESTAMP '2021-10-31 00:00:00')
),
usage AS (
    SELECT id,
           COUNT(parcel_id) > 0 AS has_parcel,
           BOOL_OR(COALESCE(drop_type = 'LOCKER', FALSE)) AS has_dropped_in_locker,
           BOOL_OR(COALESCE(drop_type = 'PUDO', FALSE)) AS has_dropped_in_pudo,
           BOOL_OR(COALESCE(sent_type = 'LOCKER', FALSE)) AS has_sent_to_locker,
           BOOL_OR(COALESCE(sent_type = 'PUDO', FALSE)) AS has_sent_to_pudo,
           MAX(CAST(creation_date AS DATE)) AS last_parcel_date
    FROM joined GROUP BY id
),
profile AS (
    SELECT u.*, g.has_parcel, g.has_dropped_in_locker, g.has_dropped_in_pudo, g.has_sent_to_locker,
           g.has_sent_to_pudo, g.last_parcel_date,
           (2024 * 12 + 10) - (year(g.last_parcel_date) * 12 + month(g.last_parcel_date)) AS raw_months
    FROM users u LEFT JOIN usage g ON g.id = u.id
),
months AS (
    SELECT *,
           CASE WHEN raw_months > 0 AND 31 < day(last_parcel_date) THEN raw_months - 1
                WHEN raw_months < 0 AND 31 > day(last_parcel_date) THEN raw_months + 1
                ELSE raw_months END AS m
    FROM profile
)
SELECT m.id,
       upper(NULLIF(m.title, '')) AS civility,
       m.last_name, m.first_name, lower(m.email) AS email, m.phone, m.language,
       CASE WHEN m.has_parcel THEN 'Client' ELSE 'Prospect' END AS user_type,
       m.billing_address.postal_code AS postal_code,
       m.billing_address.country_code AS country_code,
       NOT COALESCE(m.is_inactive = TRUE, FALSE) AS is_active,
       m.business_id IS NOT NULL AS is_business_account,
       m.favorite_pickup_code,
       fr.pickup_type AS favorite_pickup_type,
       COALESCE(m.has_dropped_in_locker, FALSE) AS has_dropped_in_locker,
       COALESCE(m.has_dropped_in_pudo, FALSE) AS has_dropped_in_pudo,
       COALESCE(m.has_sent_to_locker, FALSE) AS has_sent_to_locker,
       COALESCE(m.has_sent_to_pudo, FALSE) AS has_sent_to_pudo,
       m.last_parcel_date,
       CASE WHEN m.m < 3 THEN 'less than 3 months'
            WHEN m.m BETWEEN 3 AND 5 THEN '3-6 months'
            WHEN m.m >= 6 THEN '6+ months'
            ELSE 'Prospect' END AS usage_recency_segment,
       COALESCE(m.m <= 12 AND m.business_id IS NULL, FALSE) AS active_optin_12mo
FROM months m
LEFT JOIN points fr ON fr.location_code = m.favorite_pickup_code
)
SELECT user_type, usage_recency_segment, COUNT(DISTINCT id) AS users,
       COUNT(DISTINCT CASE WHEN active_optin_12mo THEN id END) AS active_12mo
FROM segments GROUP BY ALL
