-- The counting rules of a support-sector provider that counts visits of any duration.
SELECT true AS short_visits_count, '60' AS referral_desk
