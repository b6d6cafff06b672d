-- The default rules for short visits and for the referral desk's people without a file.
SELECT false AS short_visits_count, '65' AS referral_desk
