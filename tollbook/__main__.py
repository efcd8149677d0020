from tollbook.cli import main

raise SystemExit(main())
