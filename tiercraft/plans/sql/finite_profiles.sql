-- The profile table with NaN and the infinities as null.
SELECT if(isfinite(COLUMNS(* EXCLUDE (developer_id, primary_language, languages_used, profile_type))::DOUBLE),
          COLUMNS(* EXCLUDE (developer_id, primary_language, languages_used, profile_type)), NULL),
       developer_id, primary_language, languages_used, profile_type
FROM dev_profiles
