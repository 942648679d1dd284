from firmscope.cli import main

raise SystemExit(main())
