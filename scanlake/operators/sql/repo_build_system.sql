WITH e AS (
  SELECT substr(root, length('data/repos/') + 1) AS repository, rel_path, strpos(rel_path, '/') = 0 AS is_root
  FROM checkout_files WHERE starts_with(root, 'data/repos/')
), f AS (
  SELECT repository,
         bool_or(is_root AND rel_path IN ('pom.xml', 'build.gradle', 'build.gradle.kts')) AS java,
         bool_or(is_root AND (rel_path IN ('pyproject.toml', 'setup.py', 'requirements.txt', 'Pipfile')
                              OR suffix(rel_path, '.py'))) AS python,
         bool_or(is_root AND rel_path = 'pom.xml') AS maven,
         bool_or(is_root AND rel_path IN ('gradlew', 'gradlew.bat')) AS wrapper,
         bool_or(is_root AND rel_path IN ('build.gradle', 'build.gradle.kts')) AS gradle
  FROM e GROUP BY repository
)
SELECT repository, CASE WHEN java THEN 'java' WHEN python THEN 'python' END AS language,
       CASE WHEN NOT java THEN NULL WHEN maven THEN 'maven' WHEN wrapper THEN 'gradle_wrapper'
            WHEN gradle THEN 'gradle' END AS build_system
FROM f
